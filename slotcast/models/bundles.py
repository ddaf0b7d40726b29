"""Feature bundling: dictionary-encode correlated binned features into one column, with a code per bin combination.

One histogram over a bundled column then covers all of its features. The encoding is lossless: a sample only decides
which combinations get a code, and rows with any other combination fall back to one column per feature.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from slotcast.models.splitting import TreeRouter, splitmix

_MAX_CODES = 256

# The fraction of sampled rows with a unique combination estimates the fraction of all rows that will have no code.
_MAX_LONE_SHARE = 0.003


@dataclass(frozen=True)
class FeatureBundleLayout:
    """The column index and code-to-bin lookup of each feature, and the number of codes in each column.

    Bin and code matrices store data rows along the last axis.
    """

    columns: np.ndarray
    bins: np.ndarray
    n_codes: np.ndarray

    @classmethod
    def plain(cls, n_bins: np.ndarray) -> FeatureBundleLayout:
        """Create an unbundled layout with one column per feature, using bin indices as codes."""
        return cls(
            np.arange(len(n_bins)),
            np.tile(np.arange(n_bins.max()), (len(n_bins), 1)),
            n_bins,
        )

    @classmethod
    def bundled(cls, sample: np.ndarray) -> FeatureBundleLayout:
        """Bundle features greedily, in descending order of bin count.

        Each feature goes to the eligible column whose cardinality grows by the smallest factor, or to a new column.
        """
        columns = np.empty(len(sample), np.intp)
        codes = []
        n_bins = sample.max(axis=1).astype(np.intp) + 1
        for feature in np.argsort(-n_bins, kind="stable"):
            growth = {}
            for column, column_codes in enumerate(codes):
                counts = np.bincount(column_codes * n_bins[feature] + sample[feature])
                if np.count_nonzero(counts) <= _MAX_CODES and np.sum(
                    counts == 1
                ) <= _MAX_LONE_SHARE * len(column_codes):
                    growth[column] = np.count_nonzero(counts) / (column_codes.max() + 1)
            column = columns[feature] = min(growth, key=growth.get, default=len(codes))
            if not growth:
                codes.append(np.zeros(sample.shape[1], np.intp))
            codes[column] = np.unique(
                codes[column] * n_bins[feature] + sample[feature], return_inverse=True
            )[1]

        n_codes = np.max(codes, axis=1) + 1
        bins = np.zeros((len(sample), n_codes.max()), sample.dtype)
        np.put_along_axis(bins, np.array(codes)[columns], sample, axis=1)
        return cls(columns, bins, n_codes)

    @property
    def width(self) -> int:
        """The maximum number of codes in any column."""
        return self.bins.shape[1]

    def encode(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode binned rows, returning their codes and a mask of the rows that were encoded losslessly."""
        hash_weights = splitmix(np.arange(len(bins), dtype=np.uint64))
        codes = np.empty((len(self.n_codes), bins.shape[1]), bins.dtype)
        is_exact = np.ones(bins.shape[1], bool)
        for column, n_codes in enumerate(self.n_codes):
            features = np.flatnonzero(self.columns == column)
            code_bins, row_bins = self.bins[features, :n_codes], bins[features]
            code_hashes, row_hashes = (
                hash_weights[features] @ matrix.astype(np.uint64)
                for matrix in (code_bins, row_bins)
            )
            order = np.argsort(code_hashes)
            codes[column] = row_codes = take_unchecked(
                order, np.searchsorted(code_hashes[order], row_hashes)
            )
            is_exact &= (code_bins.take(row_codes, axis=1) == row_bins).all(axis=0)
        return codes, is_exact

    def router(
        self, nodes: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a function that maps a code matrix and row indices to leaf indices. Leaves transition to themselves."""
        routes = TreeRouter.of(nodes["feature"], nodes["value"])
        transitions = routes.left[:, None] + (
            self.bins[routes.feature] > routes.value[:, None]
        )
        transitions = np.where(
            routes.feature[:, None] < 0, np.arange(len(nodes))[:, None], transitions
        )

        def find_leaves(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
            offsets = self.columns[routes.feature] * codes.shape[1]
            node = np.zeros(1, np.intp)
            for _ in range(max(1, int(nodes["id"][-1]).bit_length() - 1)):
                node = take_unchecked(
                    transitions,
                    node * self.width
                    + take_unchecked(codes, take_unchecked(offsets, node) + rows),
                )
            return node

        return find_leaves

    def by_bin(self, by_code: np.ndarray, n_bins: np.ndarray) -> np.ndarray:
        """Convert sums indexed by column (first axis) and code (last axis) to sums by feature and bin."""
        sums = []
        for column, bins, n in zip(self.columns, self.bins, n_bins, strict=True):
            n_codes = self.n_codes[column]
            sums.append(
                by_code[column, ..., :n_codes]
                @ (bins[:n_codes, None] == np.arange(n)).astype(float)
            )
        return np.concatenate(sums, axis=-1)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by index, wrapping out-of-range indices. Skipping the bounds check halves the run time."""
    return values.take(indices, mode="wrap")
