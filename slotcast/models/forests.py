"""Train deep random forests on large datasets and store them as node tables.

MLlib shuffles one histogram per node and partition, and sends all nodes built so far to every task on every pass. With
hundreds of thousands of nodes per tree, that overhead dominates training. Here, only the few large nodes near the root
are split using aggregated histograms. The rows are then shuffled once, by node, and each task builds subtrees locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, struct
from pyspark.sql.types import ArrayType

from slotcast.models.splitting import NODE_DTYPE, TreeRouter, Splitter, make_leaf_nodes
from slotcast.session import concurrently
from slotcast.sources.shipping import ship_package
from slotcast.sources.storage import new_scratch_path

# A node's rows are shuffled to a single task only if they exceed neither this count nor this fraction of all rows.
MAX_SUBTREE_ROWS = 250_000
MAX_SUBTREE_SHARE = 0.25

# Approximate sample size for computing bin edges, as in MLlib. The trees are still trained on all rows.
EDGE_SAMPLE_ROWS = 10_000

_PACK_BYTES = 4 * 2**20
_SUBTREE_ROWS_PER_TASK = 1_000_000
_NODE_SCHEMA = "tree int, id bigint, feature int, value double, n_rows bigint"


@dataclass(frozen=True)
class TableForest:
    """A forest of equally weighted trees, stored as a Parquet node table at ``<path>/data``."""

    path: str

    @classmethod
    def load(cls, path: str) -> TableForest:
        """Open a saved forest lazily, without reading any data."""
        return cls(path)

    def save(self, path: str) -> None:
        """Copy the node table to another directory."""
        self.nodes(SparkSession.active()).write.parquet(f"{path}/data")

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Columns shared with MLlib's save format use the same names."""
        return spark.read.parquet(f"{self.path}/data")

    def routes(self, spark: SparkSession) -> list[TreeRouter]:
        """Collect the trees as array-backed routers, using 16 bytes per node."""
        columns = (
            "treeID",
            "nodeData.id",
            "nodeData.split.featureIndex",
            "nodeData.value",
        )
        tree_ids, node_ids, feature, value = (
            col.to_numpy() for col in self.nodes(spark).select(*columns).toArrow()
        )
        indices_by_tree = np.split(
            np.lexsort((node_ids, tree_ids)), np.cumsum(np.bincount(tree_ids))[:-1]
        )
        return [
            TreeRouter.of(feature[indices], value[indices])
            for indices in indices_by_tree
        ]


def weighted_prediction(
    spark: SparkSession, terms: Sequence[tuple[TableForest, Column]]
) -> Column:
    """Return the weighted sum of the forests' predictions for ``features``, skipping a forest where its weight is 0."""
    ship_package(spark)
    loaders = [lambda forest=forest: forest.routes(spark) for forest, _ in terms]
    broadcast_forests = spark.sparkContext.broadcast(
        concurrently(spark, loaders, width=2)
    )

    def predict(features: pa.Array, weights: pa.Array) -> pa.Array:
        matrix = lists_to_matrix(features)
        sums = np.zeros(len(features))
        for trees, weight in zip(
            broadcast_forests.value, lists_to_matrix(weights).T, strict=True
        ):
            row_idx = np.flatnonzero(weight)
            inputs = matrix[row_idx]
            sums[row_idx] += (
                weight[row_idx]
                * sum(tree.value[tree.leaf_of(inputs)] for tree in trees)
                / len(trees)
            )
        return pa.array(sums)

    return arrow_udf(predict, "double")(
        _features_as_float_array(), array(*(weight for _, weight in terms))
    )


@dataclass(frozen=True)
class BinnedRows:
    """Training rows with features encoded as bin indices, serialized in ``packs`` of a few megabytes each.

    ``edges`` holds, for each feature, the upper bound of every bin except the last.
    """

    packs: DataFrame
    edges: np.ndarray
    n_rows: int
    mean_label: float

    @classmethod
    def of(
        cls, train_df: DataFrame, n_rows: int, mean_label: float, n_bins: int, seed: int
    ) -> BinnedRows:
        """Bin a DataFrame with a ``features`` column (vector or array) and a ``demand`` label."""
        ship_package(train_df.sparkSession)
        features = features_as_array(train_df).alias("features")
        sample = (
            train_df.sample(
                min(1.0, max(EDGE_SAMPLE_ROWS, n_bins**2) / n_rows), seed=seed
            )
            .select(features)
            .toArrow()
        )
        edges = np.array(
            [
                compute_bin_edges(column, n_bins)
                for column in lists_to_matrix(sample["features"].combine_chunks()).T
            ]
        )

        def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bins, labels = bytearray(), bytearray()
            for batch in batches:
                binned_columns = list(
                    map(np.searchsorted, edges, lists_to_matrix(batch["features"]).T)
                )
                bins += np.array(binned_columns, get_bin_dtype(edges)).T.tobytes()
                labels += batch["demand"].to_numpy().tobytes()
                if len(bins) + len(labels) >= _PACK_BYTES:
                    yield pa.record_batch(
                        {"bins": [bytes(bins)], "labels": [bytes(labels)]}
                    )
                    bins, labels = bytearray(), bytearray()
            if labels:
                yield pa.record_batch(
                    {"bins": [bytes(bins)], "labels": [bytes(labels)]}
                )

        packs = train_df.select(features, F.col("demand").cast("double")).mapInArrow(
            bin_and_pack, "bins binary, labels binary"
        )
        return cls(packs, edges, n_rows, mean_label)

    def grow(
        self, seeds: Sequence[int], max_depth: int, min_leaf_rows: int
    ) -> TableForest:
        """Train one tree per seed, each on all rows."""
        spark, (n_features, n_edges) = self.packs.sparkSession, self.edges.shape
        splitters = [
            Splitter(seed, max_depth, min_leaf_rows, n_features, n_edges + 1)
            for seed in seeds
        ]
        max_rows = min(MAX_SUBTREE_ROWS, MAX_SUBTREE_SHARE * self.n_rows)
        top_nodes = self._crowns(splitters, max_rows)
        is_root = [
            splitters[i].may_split(nodes) & (nodes["n_rows"] <= max_rows)
            for i, nodes in enumerate(top_nodes)
        ]
        top_tables = [
            _nodes_to_arrow(i, nodes[~is_root[i]], self.edges)
            for i, nodes in enumerate(top_nodes)
        ]
        subtrees_df = self._subtrees(splitters, top_nodes, is_root)
        nodes_df = subtrees_df.union(
            spark.createDataFrame(pa.concat_tables(top_tables), _NODE_SCHEMA).coalesce(
                1
            )
        )

        split_col = struct(F.col("feature").alias("featureIndex")).alias("split")
        node_col = struct("id", "value", F.col("n_rows").alias("rawCount"), split_col)
        path = new_scratch_path(spark)
        nodes_df.select(
            F.col("tree").alias("treeID"), node_col.alias("nodeData")
        ).write.parquet(f"{path}/data")
        return TableForest(path)

    def _crowns(
        self, splitters: Sequence[Splitter], max_rows: float
    ) -> list[np.ndarray]:
        """Build the top levels of all trees by splitting nodes with more than ``max_rows`` rows, one level per scan."""
        top_nodes = [
            make_leaf_nodes(np.array([1]), self.mean_label, self.n_rows)
            for _ in splitters
        ]
        for depth in range(splitters[0].max_depth):
            frontier = {}
            for tree, nodes in enumerate(top_nodes):
                is_large = (
                    splitters[tree].may_split(nodes)
                    & (nodes["id"] >= 2**depth)
                    & (nodes["n_rows"] > max_rows)
                )
                if is_large.any():
                    frontier[tree] = is_large, splitters[tree].tried(
                        nodes["id"][is_large]
                    )
            if not frontier:
                break
            for tree, histograms in self._histograms(
                splitters, top_nodes, frontier
            ).items():
                nodes, (is_large, candidates) = top_nodes[tree], frontier[tree]
                nodes[is_large], children = splitters[tree].split(
                    nodes[is_large], candidates, histograms
                )
                top_nodes[tree] = np.concatenate([nodes, children])
        return top_nodes

    def _histograms(
        self,
        splitters: Sequence[Splitter],
        top_nodes: Sequence[np.ndarray],
        frontier: dict,
    ) -> dict:
        """Aggregate histograms over all rows. ``frontier`` maps each tree to a node mask and candidate features."""
        edges = self.edges

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = {}
            for bins, labels in (
                pack for batch in batches for pack in _unpack_batches(batch, edges)
            ):
                for tree, (is_large, candidates) in frontier.items():
                    row_idx, node_idx = _find_rows_in_leaves(
                        top_nodes[tree], is_large, bins
                    )
                    acc[tree] = acc.get(tree, 0) + splitters[tree].histograms(
                        candidates, bins, labels, row_idx, node_idx
                    )
            for tree, (counts, label_sums) in acc.items():
                cells = np.flatnonzero(counts)
                columns = [
                    np.full(len(cells), tree, np.int32),
                    cells,
                    counts.take(cells),
                    label_sums.take(cells),
                ]
                yield pa.record_batch(columns, ["tree", "cell", "n_rows", "total"])

        partials_df = self.packs.mapInArrow(
            aggregate_partition, "tree int, cell bigint, n_rows double, total double"
        )
        totals = partials_df.groupBy("tree", "cell").sum("n_rows", "total").toArrow()
        tree_ids, cells, *stats = (column.to_numpy() for column in totals)
        result = {
            tree: np.zeros((2, *candidates.shape, splitters[tree].n_bins))
            for tree, (_, candidates) in frontier.items()
        }
        for tree, histograms in result.items():
            histograms.reshape(2, -1)[:, cells[tree_ids == tree]] = [
                stat[tree_ids == tree] for stat in stats
            ]
        return result

    def _subtrees(
        self,
        splitters: Sequence[Splitter],
        top_nodes: Sequence[np.ndarray],
        is_root: Sequence[np.ndarray],
    ) -> DataFrame:
        """Shuffle rows by the subtree roots marked in ``is_root`` and build each subtree within a single task."""
        edges = self.edges

        def key_by_subtree(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bins, labels in (
                pack for batch in batches for pack in _unpack_batches(batch, edges)
            ):
                for tree, nodes in enumerate(top_nodes):
                    row_idx, node_idx = _find_rows_in_leaves(nodes, is_root[tree], bins)
                    rows_by_root = np.split(
                        row_idx[np.argsort(node_idx)],
                        np.cumsum(np.bincount(node_idx))[:-1],
                    )
                    records = [
                        {
                            "tree": tree,
                            "id": root_id,
                            "bins": bins[idx].tobytes(),
                            "labels": labels[idx].tobytes(),
                        }
                        for root_id, idx in zip(
                            nodes["id"][is_root[tree]], rows_by_root, strict=False
                        )
                        if len(idx)
                    ]
                    if records:
                        yield pa.RecordBatch.from_pylist(records)

        def build_subtree(key, group):
            tree, root_id = (part.as_py() for part in key)
            bins, labels = map(
                np.concatenate, zip(*_unpack_batches(group, edges), strict=True)
            )
            return _nodes_to_arrow(
                tree, splitters[tree].subtree(root_id, bins, labels), edges
            )

        n_cores = self.packs.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            n_cores, math.ceil(self.n_rows * len(top_nodes) / _SUBTREE_ROWS_PER_TASK)
        )
        keyed_df = self.packs.mapInArrow(
            key_by_subtree, "tree bigint, id bigint, bins binary, labels binary"
        )
        return (
            keyed_df.repartition(n_tasks, "tree", "id")
            .groupBy("tree", "id")
            .applyInArrow(build_subtree, _NODE_SCHEMA)
        )


def features_as_array(df: DataFrame) -> Column:
    """Return the ``features`` column as an array, converting it from a vector if needed."""
    return (
        F.col("features")
        if isinstance(df.schema["features"].dataType, ArrayType)
        else _features_as_float_array()
    )


def _features_as_float_array() -> Column:
    """Convert ``features`` to float32: lossless for single-precision input, and halves transfer to Python workers."""
    return vector_to_array(F.col("features"), "float32")


def compute_bin_edges(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute near equal-frequency bin edges as midpoints of adjacent distinct values. Unused edges are inf."""
    values, counts = np.unique(sample.astype(np.float64), return_counts=True)
    cuts = np.arange(len(values) - 1)
    if len(values) > n_bins:
        target_ranks = np.arange(1, n_bins) * len(sample) / n_bins
        cuts = np.unique(
            np.abs(np.cumsum(counts)[:-1] - target_ranks[:, None]).argmin(axis=1)
        )
    return np.r_[
        (values[cuts] + values[cuts + 1]) / 2, np.full(n_bins - 1 - len(cuts), np.inf)
    ]


def get_bin_dtype(edges: np.ndarray) -> np.dtype:
    """Return the smallest dtype that can hold any bin index."""
    return np.min_scalar_type(edges.shape[1])


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _unpack_batches(
    packs: pa.RecordBatch | pa.Table, edges: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for bins, labels in zip(packs["bins"], packs["labels"], strict=True):
        matrix = np.frombuffer(bins.as_buffer(), get_bin_dtype(edges)).reshape(
            -1, len(edges)
        )
        yield matrix, np.frombuffer(labels.as_buffer(), np.float64)


def _find_rows_in_leaves(
    nodes: np.ndarray, leaf_mask: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows that reach a leaf in ``leaf_mask``, and each one's index among those leaves."""
    leaf_idx = TreeRouter.of(nodes["feature"], nodes["value"]).leaf_of(bins)
    row_idx = np.flatnonzero(leaf_mask[leaf_idx])
    return row_idx, (np.cumsum(leaf_mask) - 1)[leaf_idx[row_idx]]


def _nodes_to_arrow(tree: int, nodes: np.ndarray, edges: np.ndarray) -> pa.Table:
    """Convert nodes to a ``_NODE_SCHEMA`` table, replacing each split's bin index with the bin's upper bound."""
    columns = {name: nodes[name].copy() for name in NODE_DTYPE.names}
    is_split = nodes["feature"] >= 0
    columns["value"][is_split] = edges[
        nodes["feature"][is_split], nodes["value"][is_split].astype(np.intp)
    ]
    return pa.table({"tree": np.full(len(nodes), tree, np.int32), **columns})
