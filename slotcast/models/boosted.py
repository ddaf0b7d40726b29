"""Histogram-based gradient boosting for large datasets, with all models sharing one binned copy and the same scans.

MLlib caches the data again for every fit, at four bytes per value, and scans it once per level of each tree. Here a
feature bundle takes one byte per row and each model adds only its residual. Tasks build partial histograms, which are
summed to select the splits.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, lit, pmod, when, xxhash64

from slotcast.models.bundles import FeatureBundleLayout, take_unchecked
from slotcast.models.forests import (
    EDGE_SAMPLE_ROWS,
    lists_to_matrix,
    compute_bin_edges,
    get_bin_dtype,
    features_as_array,
)
from slotcast.models.splitting import Splitter, make_leaf_nodes, splitmix
from slotcast.session import release_shuffle_files
from slotcast.sources.shipping import ship_package
from slotcast.sources.storage import IterativeScratchTable

# Checkpoint interval in boosting rounds. Storing the residuals truncates their lineage.
ROUNDS_PER_STORE = 25

# If the partial histograms of all tasks exceed this total size, reduce them with a shuffle before collecting.
MAX_COLLECTED_BYTES = 128 * 2**20

_ROWS_PER_TASK = 4_000_000
_ROWS_PER_BLOCK = 60_000
_BLOCK_SCHEMA = "draws binary, bins binary, roles binary, residuals binary"
_FITTED, _HELD_OUT = 1, 2


@dataclass
class Booster:
    """State of one model: hyperparameters, train/validation split index, and per-round trees and MSE.

    Tree nodes are sorted by id. A split node's ``value`` is the upper bound of its left branch.
    """

    split: int
    rate: float
    max_depth: int
    min_leaf_rows: int
    row_share: float
    feature_share: float
    patience: int | None
    budget: int
    trees: list[np.ndarray] = field(default_factory=list)
    train_errors: list[float] = field(default_factory=list)
    held_out_errors: list[float] = field(default_factory=list)

    @property
    def weights(self) -> list[float]:
        """Tree weights: 1 for the first tree, as in MLlib, and the learning rate for the rest."""
        return [1.0] + [self.rate] * (len(self.trees) - 1)

    @property
    def goes_on(self) -> bool:
        """Whether training should continue, given the round limit and early stopping."""
        if self.patience is None or not self.held_out_errors:
            return len(self.trees) < self.budget
        return len(self.trees) < min(
            self.budget, np.argmin(self.held_out_errors) + 1 + self.patience
        )


def train_boosters(
    df: DataFrame,
    splits: Sequence[tuple[Column, Column | None]],
    boosters: Sequence[Booster],
    n_bins: int,
    seed: int,
) -> None:
    """Train the boosters in place until all have stopped. Each split is a (training, validation) pair of filters.

    Sampling is based on a hash of each row's content, so the trees do not depend on partitioning or row order.
    """
    spark = df.sparkSession
    ship_package(spark)
    release_shuffle_files(spark)
    binned_df, edges, layouts = _bin_features(df, splits, n_bins, seed)
    read_blocks = partial(
        _merge_into_blocks, kind=get_bin_dtype(edges), n_boosters=len(boosters)
    )
    split_indices = [booster.split for booster in boosters]
    scratch = IterativeScratchTable()
    cached_rdds = []

    def cache(packs: RDD) -> RDD:
        cached_rdds.append(packs.persist(StorageLevel.MEMORY_AND_DISK))
        return packs

    row_blocks = cache(binned_df.rdd.mapPartitions(read_blocks))
    n_rounds = 0
    try:
        while active := {
            idx: booster for idx, booster in enumerate(boosters) if booster.goes_on
        }:
            updates = {}
            for idx, nodes in _grow_round(
                row_blocks, active, edges, layouts, seed + n_rounds
            ).items():
                active[idx].trees.append(_set_split_thresholds(nodes, edges))
                updates[idx] = nodes, active[idx].weights[-1]
            n_rounds += 1

            row_blocks = row_blocks.mapPartitions(
                partial(_update_residuals, steps=updates, layouts=layouts)
            )
            if n_rounds % ROUNDS_PER_STORE == 0:
                checkpoint_df = scratch.store(
                    spark.createDataFrame(
                        row_blocks.map(_RowBlock.as_row), _BLOCK_SCHEMA
                    )
                )
                row_blocks = checkpoint_df.repartition(
                    row_blocks.getNumPartitions()
                ).rdd.mapPartitions(read_blocks)
                release_shuffle_files(spark)
            errors = (
                cache(row_blocks)
                .map(partial(_RowBlock.squared_errors, split_of=split_indices))
                .sum()
            )
            for idx, booster in active.items():
                counts, sums = errors[idx]
                booster.train_errors.append(float(sums[_FITTED] / counts[_FITTED]))
                if counts[_HELD_OUT]:
                    booster.held_out_errors.append(
                        float(sums[_HELD_OUT] / counts[_HELD_OUT])
                    )
            cached_rdds.pop(0).unpersist()
    finally:
        for row_blocks in cached_rdds:
            row_blocks.unpersist()
        scratch.drop(spark)


@dataclass(frozen=True)
class _TreeLevel:
    """A partially grown tree, the leaves that need histograms (``wanted``), and its row sampling settings."""

    nodes: np.ndarray
    wanted: np.ndarray
    split: int
    row_share: float
    seed: int


@dataclass(frozen=True)
class _RowBlock:
    """A columnar block of rows, with rows along the last axis of each array.

    Each row has a sampling hash, a code per column, a role (training, validation or unused) per split, and a
    residual per booster. The number of columns in ``bins`` identifies the block's ``FeatureBundleLayout``.
    """

    draws: np.ndarray
    bins: np.ndarray
    roles: np.ndarray
    residuals: np.ndarray

    def as_row(self) -> tuple[bytes, ...]:
        return tuple(
            array.tobytes()
            for array in (self.draws, self.bins, self.roles, self.residuals)
        )

    def squared_errors(self, split_of: Sequence[int]) -> np.ndarray:
        """Return the row count and sum of squared residuals per booster and role."""
        pairs = zip(self.roles[split_of], self.residuals**2, strict=True)
        return np.array(
            [
                [np.bincount(roles, weights, 3) for weights in (None, squares)]
                for roles, squares in pairs
            ]
        )

    def count(
        self,
        booster_idx: int,
        level: _TreeLevel,
        find_leaves: Callable,
        blocks: np.ndarray,
    ) -> None:
        """Accumulate row counts and residual sums into ``blocks``, one histogram per column, by leaf and code."""
        rows = np.flatnonzero(self.roles[level.split] == _FITTED)
        if level.row_share < 1:
            rows = rows[
                splitmix(self.draws.take(rows) + np.uint64(level.seed))
                < np.uint64(level.row_share * 2**64)
            ]
        node_slots = np.full(len(level.nodes), -1)
        node_slots[level.wanted] = np.arange(len(level.wanted))
        row_slots = node_slots.take(find_leaves(self.bins, rows))
        selected = np.flatnonzero(row_slots >= 0)
        rows = rows.take(selected)
        offsets = row_slots.take(selected) * blocks.shape[-1]
        residuals = self.residuals[booster_idx].take(rows)
        for (counts, sums), codes in zip(
            blocks.reshape(len(blocks), 2, -1), self.bins, strict=True
        ):
            cell_indices = offsets + take_unchecked(codes, rows)
            counts += np.bincount(cell_indices, None, len(counts))
            sums += np.bincount(cell_indices, residuals, len(sums))


def _update_residuals(
    packs: Iterable[_RowBlock],
    steps: Mapping[int, tuple[np.ndarray, float]],
    layouts: Mapping[int, FeatureBundleLayout],
) -> Iterator[_RowBlock]:
    """Yield the row blocks with each booster's new weighted tree prediction subtracted from its residuals."""
    routers = {
        (idx, key): layout.router(nodes)
        for idx, (nodes, _) in steps.items()
        for key, layout in layouts.items()
    }
    for block in packs:
        residuals = block.residuals.copy()
        rows = np.arange(len(block.draws))
        for idx, (nodes, weight) in steps.items():
            residuals[idx] -= (weight * nodes["value"]).take(
                routers[idx, len(block.bins)](block.bins, rows)
            )
        yield replace(block, residuals=residuals)


def _bin_features(
    df: DataFrame,
    splits: Sequence[tuple[Column, Column | None]],
    n_bins: int,
    seed: int,
) -> tuple[DataFrame, np.ndarray, dict[int, FeatureBundleLayout]]:
    """Bin the features and serialize the rows into evenly partitioned chunks with ``_BLOCK_SCHEMA``.

    Returns the chunks, the bin edges of each feature, and the chunk layouts keyed by number of columns.
    """
    n_rows = df.count()
    features = features_as_array(df)
    label = col("demand").cast("double")
    row_hash = xxhash64(
        lit(seed), "row_id" if "row_id" in df.columns else features, label
    )
    roles = [
        when(train, _FITTED)
        .when(lit(False) if validation is None else validation, _HELD_OUT)
        .otherwise(0)
        for train, validation in splits
    ]
    df = df.select(
        row_hash, features, F.array(*roles).cast("array<tinyint>"), label
    ).toDF("draw", "x", "roles", "y")

    sample_size = max(EDGE_SAMPLE_ROWS, n_bins**2)
    sampled_df = (
        df.filter(pmod("draw", lit(max(1, n_rows // sample_size))) == 0)
        .select("draw", "x")
        .distinct()
    )
    sample = sampled_df.orderBy("draw", "x").limit(2 * sample_size).toArrow()
    if len(sample) < min(n_rows, sample_size) // 2:
        # Most rows are duplicates, which share a hash and are therefore sampled either all together or not at all.
        sample = (
            df.select("draw", "x")
            .distinct()
            .orderBy("draw", "x")
            .limit(sample_size)
            .toArrow()
        )
    sample = lists_to_matrix(sample["x"].combine_chunks())
    edges = np.array([compute_bin_edges(column, n_bins) for column in sample.T])
    finite_edges = [
        feature_edges[np.isfinite(feature_edges)] for feature_edges in edges
    ]

    def assign_bins(matrix: np.ndarray) -> np.ndarray:
        return np.array(
            list(map(np.searchsorted, finite_edges, matrix.T)), get_bin_dtype(edges)
        )

    layout_options = FeatureBundleLayout.bundled(
        assign_bins(sample)
    ), FeatureBundleLayout.plain(np.isfinite(edges).sum(axis=1) + 1)
    layouts = {len(layout.n_codes): layout for layout in layout_options}

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, roles, labels = (
                batch["draw"].to_numpy(),
                lists_to_matrix(batch["roles"]).T,
                batch["y"].to_numpy(),
            )
            bins = assign_bins(lists_to_matrix(batch["x"]))
            codes, is_encoded = layouts[min(layouts)].encode(bins)
            chunks = [
                _RowBlock(
                    *(
                        array.compress(mask, axis=-1)
                        for array in (hashes, columns, roles, labels)
                    )
                )
                for columns, mask in ((codes, is_encoded), (bins, ~is_encoded))
                if mask.any()
            ]
            arrow_type = pa.list_(
                pa.struct(dict.fromkeys(vars(chunks[0]), pa.binary()))
            )
            yield pa.record_batch(
                {"pieces": pa.array([[chunk.as_row() for chunk in chunks]], arrow_type)}
            )

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_rows / (n_cores * _ROWS_PER_TASK))
    # Chunks from the same batch differ in size, so repartition them as a unit to avoid skew.
    repartitioned_df = df.mapInArrow(
        encode_batches, f"pieces array<struct<{_BLOCK_SCHEMA}>>"
    ).repartition(n_tasks)
    return repartitioned_df.select(inline_outer("pieces")), edges, layouts


def _merge_into_blocks(
    pieces: Iterable[Sequence[bytes]], kind: np.dtype, n_boosters: int
) -> Iterator[_RowBlock]:
    """Deserialize chunks and merge those with the same layout into blocks of about ``_ROWS_PER_BLOCK`` rows.

    Before the first round, every booster's residual is the label.
    """

    def concat_chunks(chunks: list[tuple]) -> _RowBlock:
        return _RowBlock(
            *(
                np.ascontiguousarray(np.hstack(arrays))
                for arrays in zip(*chunks, strict=True)
            )
        )

    buffers = defaultdict(list)
    n_buffered = defaultdict(int)
    for chunk in pieces:
        hashes, *flat_arrays = map(
            np.frombuffer, chunk, (np.uint64, kind, np.int8, np.float64)
        )
        bins, roles, residuals = (
            array.reshape(-1, len(hashes)) for array in flat_arrays
        )
        key = len(bins)
        buffers[key].append(
            (hashes, bins, roles, np.broadcast_to(residuals, (n_boosters, len(hashes))))
        )
        n_buffered[key] += len(hashes)
        if n_buffered[key] >= _ROWS_PER_BLOCK:
            del n_buffered[key]
            yield concat_chunks(buffers.pop(key))
    yield from map(concat_chunks, buffers.values())


def _grow_round(
    packs: RDD,
    boosters: Mapping[int, Booster],
    edges: np.ndarray,
    layouts: Mapping[int, FeatureBundleLayout],
    seed: int,
) -> dict[int, np.ndarray]:
    """Grow one tree per booster, adding one level to all trees in each scan.

    Uses histogram subtraction: only the smaller child of a split is aggregated, and its sibling's histogram is
    derived from the parent's.
    """
    has_bin = np.c_[np.ones(len(edges), bool), np.isfinite(edges)]
    trees = dict.fromkeys(boosters, make_leaf_nodes(np.array([1]), 0.0, 0))
    parent_hists = {}
    levels = {
        idx: _TreeLevel(trees[idx], np.array([0]), b.split, b.row_share, seed)
        for idx, b in boosters.items()
    }
    while levels:
        for idx, hist in _histograms(
            packs, levels, has_bin.sum(axis=1), layouts
        ).items():
            booster = boosters[idx]
            level = levels.pop(idx)
            nodes = trees[idx].copy()
            splitter = Splitter(
                seed,
                booster.max_depth,
                booster.min_leaf_rows,
                *has_bin.shape,
                booster.feature_share,
            )
            if idx in parent_hists:
                siblings = np.where(
                    level.wanted % 2, level.wanted + 1, level.wanted - 1
                )
                hist = np.hstack([hist, parent_hists[idx] - hist])[
                    :, np.argsort(np.r_[level.wanted, siblings])
                ]
                hist[1] *= hist[0] > 0
            else:
                count, residual_sum = hist[:, 0, : has_bin[0].sum()].sum(axis=1)
                if not count:
                    continue
                nodes = make_leaf_nodes(nodes["id"], residual_sum / count, count)

            frontier = nodes[-hist.shape[1] :]
            features = np.sort(splitter.tried(frontier["id"]))
            frontier[:], children = splitter.split(
                frontier, features, _gather_feature_histograms(hist, has_bin, features)
            )
            trees[idx], parent_hists[idx] = (
                np.concatenate([nodes, children]),
                hist[:, frontier["feature"] >= 0],
            )
            if splitter.may_split(children).any():
                smaller_children = np.arange(0, len(children), 2) + children[
                    "n_rows"
                ].reshape(-1, 2).argmin(axis=1)
                levels[idx] = replace(
                    level, nodes=trees[idx], wanted=len(nodes) + smaller_children
                )
    return trees


def _histograms(
    packs: RDD,
    levels: Mapping[int, _TreeLevel],
    n_bins: np.ndarray,
    layouts: Mapping[int, FeatureBundleLayout],
) -> dict[int, np.ndarray]:
    """Aggregate row counts and residual sums for each booster, by requested leaf and then by feature and bin."""

    def aggregate_partition(
        row_blocks: Iterable[_RowBlock],
    ) -> Iterable[tuple[int, np.ndarray]]:
        routers, hists = {}, defaultdict(dict)
        for block in row_blocks:
            key = len(block.bins)
            for idx, level in levels.items():
                if (idx, key) not in routers:
                    routers[idx, key] = layouts[key].router(level.nodes)
                    hists[idx][key] = np.zeros(
                        (key, 2, len(level.wanted), layouts[key].width)
                    )
                block.count(idx, level, routers[idx, key], hists[idx][key])
        return [
            (idx, sum(layouts[key].by_bin(by_layout[key], n_bins) for key in by_layout))
            for idx, by_layout in hists.items()
        ]

    partial_hists = packs.mapPartitions(aggregate_partition)
    totals = {}
    n_cells = 2 * n_bins.sum() * sum(len(level.wanted) for level in levels.values())
    if (
        n_cells * np.dtype(float).itemsize * packs.getNumPartitions()
        > MAX_COLLECTED_BYTES
    ):
        partial_hists = partial_hists.reduceByKey(operator.add, len(levels))
    for idx, hist in partial_hists.collect():
        totals[idx] = totals.get(idx, 0) + hist
    return totals


def _gather_feature_histograms(
    cells: np.ndarray, has_bin: np.ndarray, candidate_features: np.ndarray
) -> np.ndarray:
    """Gather each node's candidate feature histograms in ``Splitter.histograms`` layout, zero-filling missing bins."""
    indices = (has_bin.cumsum().reshape(has_bin.shape) * has_bin)[candidate_features]
    padded = np.pad(cells, [(0, 0), (0, 0), (1, 0)])
    return padded.reshape(2, -1).take(
        indices + padded.shape[2] * np.arange(len(candidate_features))[:, None, None],
        axis=1,
    )


def _set_split_thresholds(nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    nodes, is_split = nodes.copy(), nodes["feature"] >= 0
    nodes["value"][is_split] = edges[
        nodes["feature"][is_split], nodes["value"][is_split].astype(np.intp)
    ]
    return nodes
