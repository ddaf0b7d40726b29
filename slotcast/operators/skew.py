"""Detect hot keys and salt them to mitigate data skew."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, spark_partition_id

_SAMPLES_PER_HOT_KEY = 200

# Salts are hash-partitioned across tasks, so each task needs several to balance the load.
_SALTS_PER_TASK = 32

# Rows that one task can aggregate without spilling when each is expanded into a dozen groupings.
CLUSTER_ROWS = 250_000


def find_hot_keys(
    df: DataFrame, n_rows: int, key_exprs: Sequence[str], share: float
) -> list[dict[int, float]]:
    """Return the hot keys of each bigint SQL expression, mapped to their estimated share of the rows.

    A key is hot if it occurs in roughly ``share`` of the rows or more; each expression has at most ``2 / share``.
    Detection uses a sample, which only affects how work is partitioned and never the query results.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / (share * max(n_rows, 1)))
    sample_df = df.sample(fraction, seed=0).selectExpr(
        f"posexplode(array({', '.join(key_exprs)})) AS (position, value)"
    )
    threshold = max(1, share * fraction * n_rows / 2)
    hot_keys: list[dict[int, float]] = [{} for _ in key_exprs]
    for position, value, n in (
        sample_df.groupBy("position", "value")
        .count()
        .filter(col("count") > threshold)
        .collect()
    ):
        hot_keys[position][value] = n / (fraction * n_rows)
    return hot_keys


def is_in_sql(value: str, members: Collection[int]) -> str:
    """Build a SQL predicate that checks whether a bigint expression is in ``members``."""
    return (
        f"{value} IN ({', '.join(f'{member}L' for member in members)})"
        if members
        else "false"
    )


def salt_count_sql(
    value: str, hot_key_shares: Mapping[int, float], n_tasks: int
) -> str:
    """Build SQL for the number of salt buckets of a bigint expression: 1 by default, more for hot keys."""
    keys_by_salt_count = defaultdict(list)
    for key, share in hot_key_shares.items():
        keys_by_salt_count[
            2 ** math.ceil(math.log2(max(share * n_tasks * _SALTS_PER_TASK, 1)))
        ].append(key)
    cases = " ".join(
        f"WHEN {is_in_sql(value, keys)} THEN {count}"
        for count, keys in keys_by_salt_count.items()
    )
    return f"CASE {cases} ELSE 1 END" if cases else "1"


def repartition_with_salt(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, salting hot keys so that partitions hold at most about ``CLUSTER_ROWS`` rows.

    Rows of all other keys are co-located, so later aggregations by ``key`` and additional columns
    benefit from map-side partial aggregation before their shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_rows = df.count()
    n_tasks = cores * max(1, math.ceil(n_rows / (cores * CLUSTER_ROWS)))
    hash_expr = f"xxhash64(`{key}`)"
    (hot_keys,) = find_hot_keys(
        df.select(key), n_rows, [hash_expr], share=1 / (4 * n_tasks)
    )
    salt = pmod(
        F.hash(spark_partition_id(), *df.columns),
        expr(salt_count_sql(hash_expr, hot_keys, n_tasks)),
    )
    return (
        df.withColumn("_salt", salt)
        .repartition(n_tasks, key, "_salt")
        .drop("_salt")
        .sortWithinPartitions(key)
    )
