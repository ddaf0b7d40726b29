"""Task-local routines for randomised trees: building histograms, selecting splits and routing rows to leaves.

The root has id 1, and node ``i`` has children ``2 i`` and ``2 i + 1``. A row goes left if its ``feature`` is at
most the node's ``value``. A leaf has feature -1 and stores its mean label in ``value``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

NODE_DTYPE = np.dtype(
    [("id", "i8"), ("feature", "i4"), ("value", "f8"), ("n_rows", "i8")]
)

# Maximum number of subtree nodes whose histograms are held in memory at once.
_NODE_BATCH_SIZE = 512

# Relative tolerance for floating-point error caused by the order in which labels are summed.
_EPSILON = 1e-9


def make_leaf_nodes(
    ids: np.ndarray, means: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Create leaf nodes, which may be split later."""
    nodes = np.empty(len(ids), NODE_DTYPE)
    nodes["id"], nodes["feature"], nodes["value"], nodes["n_rows"] = (
        ids,
        -1,
        means,
        counts,
    )
    return nodes


@dataclass(frozen=True)
class TreeRouter:
    """Array-backed tree for routing rows to leaves. Stores each node's feature, value and left child index."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, feature: np.ndarray, value: np.ndarray) -> TreeRouter:
        """Build a router from all nodes of a tree, which must be sorted by id."""
        return cls(
            feature.copy(),
            value.copy(),
            2 * np.cumsum(feature >= 0, dtype=np.int32) - 1,
        )

    def leaf_of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        leaf_idx = np.empty(len(matrix), np.intp)
        flat = matrix.ravel()
        row_idx = np.arange(len(matrix))
        node_idx = np.zeros(len(matrix), np.intp)
        while len(row_idx):
            feature = self.feature.take(node_idx)
            if (is_leaf := feature < 0).any():
                leaf_idx[row_idx[is_leaf]] = node_idx[is_leaf]
                row_idx = row_idx[~is_leaf]
                node_idx = node_idx[~is_leaf]
                feature = feature[~is_leaf]
            node_idx = self.left.take(node_idx) + (
                flat.take(row_idx * matrix.shape[1] + feature)
                > self.value.take(node_idx)
            )
        return leaf_idx


@dataclass(frozen=True)
class Splitter:
    """Split finder for one tree over binned features. Feature sampling depends on the node id, not on the task."""

    seed: int
    max_depth: int
    min_leaf_rows: int
    n_features: int
    n_bins: int
    feature_share: float | None = None

    @property
    def n_tried(self) -> int:
        """Number of candidate features per node: the ``feature_share`` fraction if set, otherwise sqrt(n_features)."""
        return math.ceil(
            self.feature_share * self.n_features
            if self.feature_share
            else math.sqrt(self.n_features)
        )

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes whose row count and depth allow a split."""
        return (nodes["n_rows"] >= 2 * self.min_leaf_rows) & (
            nodes["id"] < 2**self.max_depth
        )

    def tried(self, node_ids: np.ndarray) -> np.ndarray:
        """Sample candidate features for each node, without replacement."""
        perm = np.tile(np.arange(self.n_features), (len(node_ids), 1))
        node_idx = np.arange(len(node_ids))
        state = node_ids.astype(np.uint64) + np.uint64(self.seed << 32)
        for i in range(self.n_tried):
            state = splitmix(state)
            swap_idx = i + (state % np.uint64(self.n_features - i)).astype(np.intp)
            perm[node_idx, swap_idx], perm[node_idx, i] = (
                perm[node_idx, i],
                perm[node_idx, swap_idx],
            )
        return perm[:, : self.n_tried]

    def histograms(
        self,
        candidates: np.ndarray,
        bins: np.ndarray,
        labels: np.ndarray,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute counts and label sums by node, candidate feature and bin. ``node_idx`` aligns with ``row_idx``."""
        result = np.empty((2, len(candidates), self.n_tried, self.n_bins))
        row_offsets = row_idx * self.n_features
        node_offsets = node_idx * self.n_bins
        row_labels = labels.take(row_idx)
        for i, features in enumerate(candidates.T):
            cells = node_offsets + bins.ravel().take(
                row_offsets + features.take(node_idx)
            )
            for stat, weights in zip(result, (None, row_labels), strict=True):
                stat[:, i] = np.bincount(
                    cells, weights, len(candidates) * self.n_bins
                ).reshape(-1, self.n_bins)
        return result

    def split(
        self, nodes: np.ndarray, candidates: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each node's best variance-reducing split, if any. Return the updated nodes and their children."""
        left_counts, left_sums = histograms.cumsum(axis=3).reshape(2, len(nodes), -1)
        total_count = left_counts[:, -1:]
        total_sum = left_sums[:, -1:]
        mean = total_sum / total_count
        right_counts = total_count - left_counts
        gains = (left_sums - left_counts * mean) ** 2 / np.maximum(
            left_counts * right_counts, 1
        )
        gains *= np.minimum(left_counts, right_counts) >= self.min_leaf_rows
        best_gain = gains.max(axis=1, keepdims=True)
        parents = np.flatnonzero(best_gain > (_EPSILON * mean) ** 2)
        cuts = (gains >= best_gain * (1 - _EPSILON)).argmax(axis=1)[parents]

        def get_child_totals(cumsum: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [cumsum[parents, cuts], cumsum[parents, -1] - cumsum[parents, cuts]]
            ).ravel()

        nodes = nodes.copy()
        nodes["feature"][parents], nodes["value"][parents] = (
            candidates[parents, cuts // self.n_bins],
            cuts % self.n_bins,
        )
        child_ids = (2 * nodes["id"][parents, None] + (0, 1)).ravel()
        child_counts = get_child_totals(left_counts)
        return nodes, make_leaf_nodes(
            child_ids, get_child_totals(left_sums) / child_counts, child_counts
        )

    def subtree(self, root_id: int, bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Build the subtree of a splittable node from its rows and return all nodes, including the root."""
        root = make_leaf_nodes(np.array([root_id]), labels.mean(), len(labels))
        finished = []
        stack = [(root, np.arange(len(labels)), np.zeros(len(labels), np.intp))]
        while stack:
            nodes, row_idx, node_idx = stack.pop()
            candidates = self.tried(nodes["id"])
            nodes, children = self.split(
                nodes,
                candidates,
                self.histograms(candidates, bins, labels, row_idx, node_idx),
            )
            can_split = self.may_split(children)
            finished += [nodes, children[~can_split]]

            router = TreeRouter.of(nodes["feature"], nodes["value"])
            feature = router.feature.take(node_idx)
            goes_right = bins.ravel().take(
                row_idx * self.n_features + feature
            ) > router.value.take(node_idx)
            # Rows of unsplit nodes use entry 0. Like rows of unsplittable children, they map to -1 and are dropped.
            child_idx = np.r_[-1, np.where(can_split, np.cumsum(can_split) - 1, -1)]
            node_idx = child_idx.take(
                (router.left.take(node_idx) + goes_right) * (feature >= 0)
            )
            children = children[can_split]
            for start in range(0, len(children), _NODE_BATCH_SIZE):
                in_batch = np.flatnonzero(
                    (node_idx >= start) & (node_idx < start + _NODE_BATCH_SIZE)
                )
                stack.append(
                    (
                        children[start : start + _NODE_BATCH_SIZE],
                        row_idx.take(in_batch),
                        node_idx.take(in_batch) - start,
                    )
                )
        return np.concatenate(finished)


def splitmix(state: np.ndarray) -> np.ndarray:
    """Return the next SplitMix64 pseudorandom value for each uint64 state."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))
