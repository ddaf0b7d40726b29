"""Exact quantiles per group, without loading a large group into a single task.

A first pass counts the values in each group. Small groups are sorted in memory. Large groups are never
collected: a histogram, which shuffles only bin counts, finds a bracket (lower and upper bound) for each quantile.
Later passes keep only the rows inside a bracket. Each further histogram narrows it by a factor of about
``N_BINS``, until few enough values remain to count them individually.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from slotcast.operators.lookup import Lookup, lookup_join, estimate_hash_table_bytes
from slotcast.sources.storage import materialize

MAX_GROUP_ROWS = 25_000
N_BINS = 2048

# Accuracy of ``percentile_approx``: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

_BRACKET_COLUMNS = ("_low", "_high", "_inside")
_GLOBAL_GROUP_KEYS = ("_everything",)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *,
    weight: str | None = None,
    aggregates: Sequence[Column] = (),
    max_group_rows: int | None = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per key, with ``aggregates`` and one column per named quantile of ``value``.

    Quantiles are interpolated linearly, so a median averages the two middle values. ``value`` must be
    finite or null; nulls are ignored. ``weight`` names a column of frequency weights.
    ``max_group_rows=None`` counts each group's distinct values in a single pass; see ``choose_max_group_rows``.
    """
    rows = rows.withColumns(
        {"_value": col(value), "_weight": col(weight) if weight else lit(1)}
    )
    if weight or max_group_rows is None:
        in_memory_aggs = [
            percentile("_value", share, col("_weight")).alias(name)
            for name, share in quantiles.items()
        ]
    else:
        in_memory_aggs = [
            _from_sorted_list(share).alias(name) for name, share in quantiles.items()
        ]
    if max_group_rows is None:
        return _aggregate_with_hash_key(rows, keys, [*aggregates, *in_memory_aggs])

    group_keys = tuple(keys) or _GLOBAL_GROUP_KEYS
    rows = rows.withColumn(*_GLOBAL_GROUP_KEYS, lit(0))
    bound_aggs = (
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        count("_value").alias("_inside"),
    )
    large_groups = Lookup.of(
        rows.groupBy(*group_keys)
        .agg(*bound_aggs, *aggregates)
        .filter(col("_inside") > max_group_rows),
        group_keys,
    )
    if not large_groups.n_bytes:
        return _aggregate_with_hash_key(rows, keys, [*aggregates, *in_memory_aggs])

    bounds = replace(
        large_groups, table=large_groups.table.select(*group_keys, *_BRACKET_COLUMNS)
    )
    quantiles_df = _search_quantiles(
        rows.select(*group_keys, "_value", "_weight"),
        bounds,
        quantiles.values(),
        max_group_rows,
    )
    quantile_columns = [
        when(col("_quantile") == i, col("_found")).alias(name)
        for i, name in enumerate(quantiles)
    ]
    stacked = large_groups.table.drop(*_BRACKET_COLUMNS).unionByName(
        quantiles_df.select(*group_keys, *quantile_columns), allowMissingColumns=True
    )
    stat_columns = [name for name in stacked.columns if name not in group_keys]
    large_group_stats = stacked.groupBy(*keys).agg(
        *(F.max(stacked[name]).alias(name) for name in stat_columns)
    )
    if not keys:
        return large_group_stats
    small_group_rows = lookup_join(rows, [bounds]).filter(isnull("_inside"))
    return _aggregate_with_hash_key(
        small_group_rows, keys, [*aggregates, *in_memory_aggs]
    ).union(large_group_stats)


def choose_max_group_rows(rows: DataFrame, value: str) -> int | None:
    """Return the ``max_group_rows`` to use, or None if the column's cardinality is too low to need a limit.

    The check shuffles no rows, so it is worthwhile for a column that is likely to have few distinct values.
    """
    n_distinct = rows.agg(hll_sketch_estimate(hll_sketch_agg(xxhash64(value)))).first()[
        0
    ]
    return None if n_distinct <= MAX_GROUP_ROWS // 2 else MAX_GROUP_ROWS


def approximate_quantile(value: str, share: float | Sequence[float]) -> Column:
    """Return a single-pass, bounded-memory quantile aggregate, for when exact results are not worth extra passes."""
    return percentile_approx(value, share, SKETCH_ACCURACY)


def _aggregate_with_hash_key(
    rows: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate with a hash as the leading group key, which speeds up Spark's sort for aggregates that collect values."""
    if not keys:
        return rows.agg(*aggregates)
    return (
        rows.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def _interpolate(lower: Column, upper: Column, rank: Column) -> Column:
    fraction = rank - floor(rank)
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def _from_sorted_list(share: float) -> Column:
    values = sort_array(collect_list("_value"))
    rank = (count("_value") - 1) * share
    return _interpolate(
        get(values, floor(rank).cast("int")), get(values, ceil(rank).cast("int")), rank
    )


def _search_quantiles(
    rows: DataFrame, bounds: Lookup, probabilities: Iterable[float], max_group_rows: int
) -> DataFrame:
    """Return the value ``_found`` for each group in ``bounds`` and each ``_quantile``, an index into ``probabilities``."""
    keys = (*bounds.keys, "_quantile")
    explode_quantiles = posexplode(lit([float(p) for p in probabilities])).alias(
        "_quantile", "_share"
    )
    bins = _build_histogram(
        _inside(rows, bounds), bounds.keys, _equal_width_bin()
    ).select("*", explode_quantiles)
    total_weight = F.sum("_weight").over(Window.partitionBy(*keys))
    brackets = _narrow_brackets(
        bins.withColumn("_rank", (total_weight - 1) * col("_share")), keys
    )

    candidates = rows.select("*", explode_quantiles).drop("_share")
    is_unresolved = col("_inside") > 0
    while True:
        brackets = materialize(brackets)
        n_bytes, max_bracket_rows = brackets.agg(
            estimate_hash_table_bytes(brackets), F.max("_inside")
        ).first()
        if not max_bracket_rows:
            break
        bracket_rows = _inside(
            candidates, Lookup(brackets.filter(is_unresolved), keys, n_bytes)
        )
        is_last_pass = max_bracket_rows <= max_group_rows
        bracket_rows = bracket_rows if is_last_pass else materialize(bracket_rows)
        bins = _build_histogram(
            bracket_rows,
            (*keys, "_rank"),
            col("_value") if is_last_pass else _equal_width_bin(),
        )
        brackets = brackets.filter(~is_unresolved).unionByName(
            _narrow_brackets(bins, keys)
        )
        if is_last_pass:
            break
        candidates = bracket_rows.select(*candidates.columns)
    return brackets.select(
        *keys, _interpolate(col("_low"), col("_high"), col("_rank")).alias("_found")
    )


def _inside(rows: DataFrame, brackets: Lookup) -> DataFrame:
    return lookup_join(rows, [brackets]).filter(
        col("_value").between(col("_low"), col("_high"))
    )


def _equal_width_bin() -> Column:
    """Return the bin index. Halving avoids overflow, and each bound gets its own bin so every pass makes progress."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    fraction = coalesce(try_divide(value / 2 - low / 2, high / 2 - low / 2), lit(0.0))
    return (
        when(value == low, -1)
        .when(value == high, N_BINS + 1)
        .otherwise(floor(fraction * N_BINS))
    )


def _build_histogram(
    rows: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    return rows.groupBy(*keys, bin_expr.alias("_bin")).agg(
        F.sum("_weight").alias("_weight"),
        count("*").alias("_rows"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_most"),
    )


def _narrow_brackets(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each key's bracket to the bin containing its ``_rank``, and make the rank relative to the new bracket."""
    cumulative_weight = col("_through")
    preceding_weight = col("_through") - col("_weight")
    cumulative_bins = bins.withColumn(
        "_through", F.sum("_weight").over(Window.partitionBy(*keys).orderBy("_bin"))
    )
    matching_bins = cumulative_bins.filter(
        (cumulative_weight > floor("_rank")) & (preceding_weight <= ceil("_rank"))
    )

    # If two bins match, the quantile lies between them and there are no values left to search.
    is_between_bins = count("*") > 1
    return matching_bins.groupBy(*keys).agg(
        when(is_between_bins, F.min("_most")).otherwise(F.min("_least")).alias("_low"),
        when(is_between_bins, F.max("_least")).otherwise(F.max("_most")).alias("_high"),
        when(is_between_bins | (F.min("_least") == F.max("_most")), 0)
        .otherwise(F.max("_rows"))
        .alias("_inside"),
        (F.max("_rank") - F.min(preceding_weight)).alias("_rank"),
    )
