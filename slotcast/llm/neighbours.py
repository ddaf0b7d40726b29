"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and is the only data broadcast; each row is stored with its leaf ID. A bounded
sample of queries is searched by brute force, and the number of leaves probed per query is increased until that
sample reaches the target recall. Queries are then cogrouped with the indexed rows by cell, a range of adjacent
leaves. A cell with many rows or many queries is salted on that side, so each task compares one bounded tile.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from slotcast.llm.arrays import run_starts, split_by_cost, to_matrix
from slotcast.llm.columns import int_array_literal, named
from slotcast.llm.kmeans_tree import KMeansTree
from slotcast.llm.workers import ship_package
from slotcast.sources.storage import drafting, materialize, read_json, write_json

log = logging.getLogger(__name__)

TILE_ROWS = 1024

_MIN_SAMPLES_PER_LEAF = 8
_MAX_VALUES_PER_BATCH = 2**21
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"
_PROBE_LIST_TYPE = pa.list_(
    pa.struct([("cell", pa.int64()), ("leaves", pa.list_(pa.int32()))])
)


class Calibration(NamedTuple):
    """The number of leaves to probe per query and the resulting recall on the sampled queries."""

    n_visits: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of ``(vec_id, vector, leaf, row_no)`` rows, with the broadcast tree and per-leaf row counts."""

    rows: DataFrame
    tree: Broadcast
    leaf_sizes: np.ndarray
    dimension: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        leaf_rows: int = 64,
        branching: int = 16,
        sample_rows: int = 32_768,
        seed: int = 42,
    ) -> NeighbourIndex:
        """Fit the tree on at most ``sample_rows`` rows, which bounds its size, and index all rows.

        A row is skipped if its integer key is null, or if its vector is null, is all zeros, has a null or non-finite
        component, or differs from the most common dimension. Duplicate rows are kept. Other columns are ignored.
        """
        spark = vectors.sparkSession
        ship_package(spark)
        valid_df = _filter_valid_vectors(vectors, key, vector)
        dimension_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimension, n_rows = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        valid_df = valid_df.filter(F.size("vector") == dimension)

        sample = _sample_by_key_hash(valid_df, n_rows, sample_rows)
        samples_per_leaf = max(
            leaf_rows * len(sample) / max(n_rows, 1),
            min(leaf_rows, _MIN_SAMPLES_PER_LEAF),
        )
        points = (
            to_matrix(sample["vector"]) if len(sample) else np.empty((0, dimension))
        )
        tree = spark.sparkContext.broadcast(
            KMeansTree.fit(points, samples_per_leaf, branching, seed)
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf", pa.array(tree.value.leaves_of(to_matrix(batch["vector"])))
                )

        assigned_df = valid_df.mapInArrow(
            assign_leaves, f"{valid_df.schema.toDDL()}, leaf int"
        )
        # Materialise a unique row ID so that even duplicate rows can be salted across tiles.
        indexed_df = materialize(
            assigned_df.withColumn("row_no", monotonically_increasing_id())
        )
        leaf_sizes = np.zeros(tree.value.n_leaves, np.int64)
        for leaf, size in indexed_df.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(indexed_df, tree, leaf_sizes, dimension)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        calibration_queries: int = 256,
        tile_rows: int = TILE_ROWS,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The output columns are ``query_id, rank, vec_id, score, leaf_visits, calibrated_recall``. ``score`` is the
        exact distance in double precision; ties go to the smaller ``vec_id``. Rows with the same key as the query
        are excluded, and if there are fewer than ``k`` candidates all are returned. Invalid queries (see ``build``)
        and queries against an empty index return no rows. Queries are deduplicated by key, keeping the smallest
        vector. ``recall`` is calibrated on at most ``calibration_queries`` queries.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                "At least one neighbour must be wanted, with a recall above 0 and at most 1."
            )
        valid_df = _filter_valid_vectors(queries, key, vector).filter(
            F.size("vector") == self.dimension
        )
        deduplicated_df = valid_df.groupBy("vec_id").agg(
            F.min("vector").alias("vector")
        )
        duplicate_key_counts = (
            self.rows.groupBy("vec_id")
            .agg(F.count("*").alias("n_own"))
            .filter("n_own > 1")
        )
        queries = materialize(
            deduplicated_df.join(duplicate_key_counts, "vec_id", "left").fillna(
                {"n_own": 1}
            )
        )
        calibration = self._calibrate(
            _sample_by_key_hash(queries, queries.count(), calibration_queries),
            k,
            recall,
        )
        log.info(
            "Visiting %d of %d leaves gave recall %.3f",
            calibration[0],
            len(self.leaf_sizes),
            calibration[1],
        )
        top_k_df = _rank_top_k(
            self._matches(queries, calibration.n_visits, k, tile_rows), k
        )
        metric_columns = {
            "leaf_visits": lit(calibration.n_visits),
            "calibrated_recall": lit(calibration.recall),
        }
        return top_k_df.select("query_id", "rank", "vec_id", "score").withColumns(
            metric_columns
        )

    def save(self, folder: str) -> None:
        """Write the rows and the tree to a staging directory, then replace any existing index in ``folder``."""
        spark = self.rows.sparkSession
        metadata = {"dimension": self.dimension, "leaf_sizes": self.leaf_sizes.tolist()}
        with drafting(spark, folder) as staging_dir:
            self.rows.write.parquet(f"{staging_dir}/rows")
            write_json(
                spark,
                f"{staging_dir}/index.json",
                {**metadata, "tree": self.tree.value.to_document()},
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NeighbourIndex:
        """Load an index written by ``save``, so that it can be queried without rebuilding."""
        ship_package(spark)
        metadata = read_json(spark, f"{folder}/index.json")
        tree = spark.sparkContext.broadcast(KMeansTree.from_document(metadata["tree"]))
        leaf_sizes = np.array(metadata["leaf_sizes"], np.int64)
        return cls(
            spark.read.parquet(f"{folder}/rows"),
            tree,
            leaf_sizes,
            metadata["dimension"],
        )

    def _calibrate(self, sample: pa.Table, k: int, wanted: float) -> Calibration:
        """Increase the probe count until the sample's mean recall minus two standard errors reaches ``wanted``."""
        if not len(sample):
            return Calibration(len(self.leaf_sizes), 1.0)
        ids = sample["vec_id"].to_numpy()
        points = to_matrix(sample["vector"])
        exact_matches = self.rows.mapInArrow(
            partial(_brute_force_search, ids, points, k), _MATCH_SCHEMA
        )
        ground_truth_leaves = defaultdict(list)
        for query_id, leaf in (
            _rank_top_k(exact_matches, k).select("query_id", "leaf").collect()
        ):
            ground_truth_leaves[query_id].append(leaf)
        required_probes = [
            _count_required_probes(
                self.tree.value, point, ground_truth_leaves[query_id]
            )
            for query_id, point in zip(ids.tolist(), points, strict=True)
            if ground_truth_leaves[query_id]
        ]
        n_visits = 1
        while True:
            recalls = np.array(
                [np.mean(probe_counts <= n_visits) for probe_counts in required_probes]
                or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= wanted:
                return Calibration(
                    min(n_visits, len(self.leaf_sizes)), float(recalls.mean())
                )
            n_visits = math.ceil(n_visits * 1.05)

    def _matches(
        self, queries: DataFrame, n_visits: int, k: int, tile_rows: int
    ) -> DataFrame:
        """Return the ``k`` nearest rows per query and tile, searching only the leaves that the query probes."""
        cells = list(split_by_cost(self.leaf_sizes, tile_rows))
        cell_of_leaf = np.repeat(
            np.arange(len(cells)), [stop - start for start, stop in cells]
        )
        assign_probes = partial(
            _assign_probes, self.tree, self.leaf_sizes, cell_of_leaf, n_visits, k
        )
        probes_ddl = "visits array<struct<cell: bigint, leaves: array<int>>>"
        queries_with_probes = materialize(
            queries.mapInArrow(assign_probes, f"{queries.schema.toDDL()}, {probes_ddl}")
        )
        probes_df = queries_with_probes.select("vec_id", "vector", inline("visits"))
        queries_per_cell = dict(probes_df.groupBy("cell").count().collect())

        def count_salt_buckets(counts: list[int]) -> Column:
            return int_array_literal(math.ceil(count / tile_rows) for count in counts)[
                col("cell")
            ]

        n_row_buckets = count_salt_buckets(
            [self.leaf_sizes[start:stop].sum() for start, stop in cells]
        )
        n_query_buckets = count_salt_buckets(
            [queries_per_cell.get(cell, 0) for cell in range(len(cells))]
        )
        indexed_df = self.rows.withColumn(
            "cell", int_array_literal(cell_of_leaf)[col("leaf")]
        )
        row_side = _tiled(
            indexed_df, "row_no", "part", n_row_buckets, "lane", n_query_buckets
        )
        query_side = _tiled(
            probes_df, "vec_id", "lane", n_query_buckets, "part", n_row_buckets
        )
        return row_side.cogroup(query_side).applyInArrow(
            lambda rows, probes: _search_tile(rows, probes, k), _MATCH_SCHEMA
        )


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    df = vectors.select(
        named(key).cast("bigint").alias("vec_id"), named(vector).alias("vector")
    )
    # NaN sorts above infinity, and a null component makes the whole condition null.
    is_finite = forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return df.filter(
        isnotnull("vec_id")
        & is_finite
        & exists("vector", lambda component: component != 0)
    )


def _sample_by_key_hash(df: DataFrame, n_rows: int, limit: int) -> pa.Table:
    """Collect the ``limit`` rows with the smallest key hash, pre-filtering so that few extra rows are shuffled."""
    hash_fraction = pmod(xxhash64("vec_id"), 2**48) / 2**48
    return (
        df.filter(hash_fraction * n_rows < 1.25 * limit + 32)
        .orderBy(hash_fraction, "vec_id")
        .limit(limit)
        .toArrow()
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Rank matches and keep the top ``k`` per query. Spark also applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _tiled(
    side: DataFrame, unique: str, own: str, n_own: Column, other: str, n_other: Column
) -> GroupedData:
    """Salt one side of each cell by hashing the ``unique`` column, and replicate it across the other side's salts."""
    return (
        side.filter(n_other > 0)
        .withColumn(own, pmod(xxhash64(unique), n_own))
        .withColumn(other, explode(sequence(lit(0), n_other - 1)))
        .groupBy("cell", "part", "lane")
    )


def _count_required_probes(
    tree: KMeansTree, query: np.ndarray, leaves: list[int]
) -> np.ndarray:
    probe_rank_by_leaf = {}
    remaining_leaves = set(leaves)
    for probe_rank, leaf in enumerate(tree.best_bins_first(query), 1):
        probe_rank_by_leaf[leaf] = probe_rank
        remaining_leaves.discard(leaf)
        if not remaining_leaves:
            break
    return np.array([probe_rank_by_leaf[leaf] for leaf in leaves])


def _assign_probes(
    tree: Broadcast,
    leaf_sizes: np.ndarray,
    cell_of_leaf: np.ndarray,
    n_visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sizes = leaf_sizes.tolist()
    cells = cell_of_leaf.tolist()

    def select_probes(query: np.ndarray, n_own: int) -> list[tuple[int, list[int]]]:
        """Select ``n_visits`` leaves, or more if needed to cover ``k`` rows excluding the query's self-matches."""
        leaves, n_rows = [], 0
        for leaf in tree.value.best_bins_first(query):
            leaves.append(leaf)
            n_rows += sizes[leaf]
            if len(leaves) >= n_visits and n_rows >= k + n_own:
                break
        return [
            (cell, list(cell_leaves))
            for cell, cell_leaves in groupby(sorted(leaves), cells.__getitem__)
        ]

    chunk_size = max(1, _MAX_VALUES_PER_BATCH // (16 * n_visits))
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            chunk = batch.slice(offset, chunk_size)
            probes = list(
                map(
                    select_probes,
                    to_matrix(chunk["vector"]),
                    chunk["n_own"].to_pylist(),
                )
            )
            yield chunk.append_column("visits", pa.array(probes, _PROBE_LIST_TYPE))


def _search_tile(rows: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Compare each leaf's rows with the queries that probe it, and return the top ``k`` matches per query."""
    matches = [_empty_matches()]
    if len(rows) and len(probes):
        ids = probes["vec_id"].to_numpy()
        points = to_matrix(probes["vector"])
        leaf_of_row = rows["leaf"].to_numpy()
        leaves = probes["leaves"].combine_chunks()
        parent_indices = pc.list_parent_indices(leaves).to_numpy()
        probed_leaves = leaves.flatten().to_numpy()
        for leaf in np.intersect1d(probed_leaves, leaf_of_row):
            query_indices = parent_indices[probed_leaves == leaf]
            matches.append(
                _find_k_nearest(
                    ids[query_indices],
                    points[query_indices],
                    rows.filter(leaf_of_row == leaf),
                    k,
                )
            )
    return _select_top_k(pa.concat_tables(matches), k)


def _brute_force_search(
    ids: np.ndarray, points: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    top_k = _empty_matches()
    for batch in batches:
        for offset in range(0, len(batch), TILE_ROWS):
            top_k = _select_top_k(
                pa.concat_tables(
                    [
                        top_k,
                        _find_k_nearest(ids, points, batch.slice(offset, TILE_ROWS), k),
                    ]
                ),
                k,
            )
    yield from top_k.to_batches()


def _find_k_nearest(
    query_ids: np.ndarray, queries: np.ndarray, rows: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest rows, pruning with a matrix product before computing exact distances."""
    ids = rows["vec_id"].to_numpy()
    points = to_matrix(rows["vector"])
    squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
        axis=1
    )
    estimates = squared_norms - 2 * queries @ points.T
    tolerance = squared_norms * (4 * points.shape[1] * np.finfo(float).eps)
    is_self_match = query_ids[:, None] == ids
    kth = min(k, len(ids)) - 1
    upper_bound = np.partition(
        np.where(is_self_match, np.inf, estimates + tolerance), kth, axis=1
    )[:, kth, None]
    query_indices, row_indices = np.nonzero(
        ~(estimates - tolerance > upper_bound) & ~is_self_match
    )

    scores = np.empty(len(row_indices))
    chunk_size = max(1, _MAX_VALUES_PER_BATCH // points.shape[1])
    for offset in range(0, len(row_indices), chunk_size):
        chunk = slice(offset, offset + chunk_size)
        scores[chunk] = np.sqrt(
            np.square(queries[query_indices[chunk]] - points[row_indices[chunk]]).sum(
                axis=1
            )
        )
    leaves = rows["leaf"].to_numpy()[row_indices]
    return _select_top_k(
        pa.table(
            {
                "query_id": query_ids[query_indices],
                "vec_id": ids[row_indices],
                "score": scores,
                "leaf": leaves,
            }
        ),
        k,
    )


def _select_top_k(matches: pa.Table, k: int) -> pa.Table:
    ordered = matches.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    starts = run_starts(ordered["query_id"].to_numpy())
    return ordered.filter(
        np.arange(len(ordered))
        - np.repeat(starts, np.diff(starts, append=len(ordered)))
        < k
    )


def _empty_matches() -> pa.Table:
    return pa.schema(
        {"query_id": "int64", "vec_id": "int64", "score": "float64", "leaf": "int32"}
    ).empty_table()
