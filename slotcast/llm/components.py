"""Connected components of a large graph, with one shuffle of the edges per iteration.

Nodes are hash-partitioned into buckets, and each bucket receives the edges of its nodes. It contracts each local
component to a two-level star: a node points to the minimum node of its own bucket, which points to the root of the
local component. This limits skew: even the root of a huge component is adjacent only to its own bucket's nodes and
one node per other bucket. Nodes are ordered by hash, so chains collapse in a logarithmic number of iterations.
Edges propagate the minimum label seen so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, explode, pmod, xxhash64

from slotcast.llm.arrays import splitmix64
from slotcast.llm.workers import ship_package
from slotcast.sources.storage import IterativeScratchTable

EDGES_PER_BUCKET = 250_000
EDGE_SCHEMA = "node bigint, other bigint, label bigint"


def label_connected_components(
    edges: DataFrame, links_per_bucket: int = EDGES_PER_BUCKET
) -> DataFrame:
    """Return each ``node`` of the ``(node, other, label)`` edges with the minimum ``label`` in its component."""
    spark = edges.sparkSession
    ship_package(spark)
    scratch_table = IterativeScratchTable()
    edges = scratch_table.store(edges.select("node", "other", "label"))
    n_buckets = max(
        math.ceil(edges.count() / links_per_bucket),
        spark.sparkContext.defaultParallelism,
    )
    bucket_cols = {
        f"{endpoint}_bucket": pmod(xxhash64(endpoint), n_buckets)
        for endpoint in ("node", "other")
    }

    def contract_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Contract edges incrementally, so memory scales with the bucket's node count rather than its edge count."""
        buffered, n_new_edges = [], 0
        for batch in batches:
            buffered.append(batch.drop_columns("bucket"))
            n_new_edges += len(batch)
            if n_new_edges > 2 * links_per_bucket:
                buffered = [_contract_to_two_level_stars(pa.concat_batches(buffered))]
                n_new_edges = 0
        yield _contract_to_two_level_stars(pa.concat_batches(buffered)).drop_columns(
            ["node_bucket", "other_bucket"]
        )

    while True:
        bucketed = edges.withColumns(bucket_cols).withColumn(
            "bucket", explode(array_distinct(array(*bucket_cols)))
        )
        edges = scratch_table.store(
            bucketed.groupBy("bucket").applyInArrow(contract_bucket, EDGE_SCHEMA)
        )
        # Some bucket gives both endpoints of an edge the same label, so once all buckets agree on each node's
        # label, every component has converged to a single label.
        labels = edges.groupBy("node").agg(
            F.min("label").alias("label"), F.max("label").alias("greatest")
        )
        if not labels.filter("label < greatest").count():
            return labels.drop("greatest")


def find_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorized union-find: merge each ``(left, right)`` pair and return the updated roots.

    ``roots`` maps each index to the minimum index in its component.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_to_two_level_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    def concat_columns(first: str, second: str) -> np.ndarray:
        return np.concatenate([edges[first].to_numpy(), edges[second].to_numpy()])

    endpoints = concat_columns("node", "other")
    _, first_indices, node_indices = np.unique(
        splitmix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    buckets = concat_columns("node_bucket", "other_bucket")[first_indices]
    left, right = np.split(node_indices, 2)
    roots = find_roots(np.arange(len(nodes)), left, right)

    min_labels = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(min_labels, roots[left], edges["label"].to_numpy())
    _, bucket_roots, group_ids = np.unique(
        roots << 32 | buckets, return_index=True, return_inverse=True
    )
    parents = np.where(
        bucket_roots[group_ids] == np.arange(len(nodes)), roots, bucket_roots[group_ids]
    )
    return pa.record_batch(
        [nodes, nodes[parents], min_labels[roots], buckets, buckets[parents]],
        schema=edges.schema,
    )
