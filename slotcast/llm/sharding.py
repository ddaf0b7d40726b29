"""Split documents into contiguous, size-balanced shards using global prefix sums. No Python runs on the executors.

Rows are range-partitioned by sort key, with one range per shuffle partition. Per-range totals give each range its
starting byte and row offsets, and a window function adds the offsets within the range. Each row is assigned to the
shard containing its middle byte. Only a few values per range and one per shard are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from slotcast.llm.columns import int_array_literal, named, get_shuffle_partitions
from slotcast.sources.storage import materialize

_OUTPUT_COLUMNS = ("size", "byte_offset", "shard", "slot")
_KEYS_SAMPLED_PER_RANGE = 32


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``size``, ``byte_offset`` (total size of preceding rows), ``shard`` and ``slot`` (row index in the shard).

    Slots are consecutive from 0. A row's size is its text's UTF-8 byte length plus 1, so null or empty text has
    size 1. Each shard's size is within one document of the mean. Documents are never split, so one larger than the
    mean can leave shards empty. Nulls in ``order_by`` sort first. Ties are broken by a hash of the text and duplicate
    rows each get their own slot, so even a heavily skewed sort key is spread across many tasks. Empty input returns
    an empty DataFrame.

    ``keep`` selects the input columns to retain (all by default); omit the text column to avoid shuffling it.
    Input columns with the same name as an output column are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    content = coalesce(named(text).cast("string"), lit(""))
    sort_keys = [
        *map(named, order_by),
        xxhash64(content),
        monotonically_increasing_id(),
    ]
    passthrough_cols = [
        name
        for name in (documents.columns if keep is None else keep)
        if name.lower() not in _OUTPUT_COLUMNS
    ]
    keyed_df = materialize(
        documents.select(
            struct(
                *(sort_key.alias(f"part_{i}") for i, sort_key in enumerate(sort_keys))
            ).alias("key"),
            (octet_length(content).cast("bigint") + 1).alias("size"),
            *(
                named(name).alias(f"kept_{i}")
                for i, name in enumerate(passthrough_cols)
            ),
        )
    )
    offsets_df, total_bytes = _add_prefix_sums(keyed_df)

    # Use decimal arithmetic: 2 * midpoint offset * n_shards can overflow 64 bits.
    shard = expr(
        f"int((2 * cast(byte_offset AS decimal(20)) + size) * {n_shards} div {2 * max(total_bytes, 1)})"
    )
    sharded_df = offsets_df.withColumn("shard", shard)
    start_row_by_shard = dict(
        sharded_df.groupBy("shard").agg(F.min("row_offset")).collect()
    )
    shard_start_row = int_array_literal(
        start_row_by_shard.get(i, 0) for i in range(n_shards)
    )[col("shard")]
    indexed_df = sharded_df.withColumn("slot", col("row_offset") - shard_start_row)
    return indexed_df.select(
        *(col(f"kept_{i}").alias(name) for i, name in enumerate(passthrough_cols)),
        *_OUTPUT_COLUMNS,
    )


def write_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Write the documents to a new ``path`` as Parquet partitioned by shard, and read them back.

    The text is shuffled once. A large shard is written by multiple tasks; reading its files in name order
    yields rows in slot order.
    """
    sharded_df = assign_shards(documents, n_shards, order_by, text)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _add_prefix_sums(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` with each row's global byte and row offsets in key order, and the total size in bytes."""
    n_ranges = get_shuffle_partitions(df)
    ranged_df = df.withColumn("range", _range_partition_id(df, n_ranges))
    n_bytes, n_rows = [0] * n_ranges, [0] * n_ranges
    for range_id, range_bytes, range_rows in (
        ranged_df.groupBy("range").agg(F.sum("size"), count("*")).collect()
    ):
        n_bytes[range_id], n_rows[range_id] = range_bytes, range_rows

    def range_start_offset(totals: list[int]) -> Column:
        return int_array_literal(accumulate(totals, initial=0))[col("range")]

    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = {
        "byte_offset": range_start_offset(n_bytes)
        + F.sum("size").over(cumulative_window)
        - col("size"),
        "row_offset": range_start_offset(n_rows)
        + row_number().over(cumulative_window)
        - 1,
    }
    return ranged_df.repartitionById(n_ranges, "range").withColumns(offsets), sum(
        n_bytes
    )


def _range_partition_id(df: DataFrame, n_ranges: int) -> Column:
    """Return each row's range partition ID, found by binary search over sampled boundary keys.

    The sample only affects load balancing, never the final result.
    """
    fraction = min(1.0, _KEYS_SAMPLED_PER_RANGE * n_ranges / max(df.count(), 1))
    sampled_keys = [
        row[0]
        for row in df.sample(fraction, seed=0)
        .orderBy("key")
        .select(to_json("key"))
        .collect()
    ]
    boundary_keys = (
        [sampled_keys[i * len(sampled_keys) // n_ranges] for i in range(1, n_ranges)]
        if sampled_keys
        else []
    )
    bounds = from_json(
        lit(f"[{','.join(boundary_keys)}]"), ArrayType(df.schema["key"].dataType)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(bounds, index + step - 1) <= col("key"), index + step
        ).otherwise(index)

    return aggregate(
        lit([2**power for power in reversed(range(n_ranges.bit_length()))]),
        lit(0),
        binary_search_step,
    )
