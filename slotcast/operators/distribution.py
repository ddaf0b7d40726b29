"""Summary statistics for histograms and box plots. Values must be finite or null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from slotcast.functions.numeric import double
from slotcast.operators.lookup import Lookup, lookup_join
from slotcast.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Distance from the box to the outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def histogram(df: DataFrame, value: str, n_bins: int = 50) -> DataFrame:
    """Count rows in equal-width bins between the minimum and maximum value, including empty bins.

    The maximum falls in the last bin, unless all values are equal. The result is empty if there are no non-null values.
    """
    values = df.select(value).dropna()
    min_value, max_value = values.agg(F.min(value), F.max(value)).first()
    low = double(min_value)
    span = double(max_value) - double(min_value)

    bin_index = coalesce(floor(try_divide(n_bins * (col(value) - low), span)), lit(0))
    binned_df = values.select(
        least(bin_index, lit(n_bins - 1)).alias("bin_no"), lit(1).alias("hit")
    )
    all_bins = df.sparkSession.range(
        0 if min_value is None else n_bins, numPartitions=1
    ).select("id", lit(0))
    counts = (
        binned_df.union(all_bins).groupBy("bin_no").agg(F.sum("hit").alias("n_rows"))
    )

    bin_no = col("bin_no")
    return counts.select(
        bin_no.cast("int"),
        (low + bin_no * span / n_bins).alias("lower_edge"),
        (low + (bin_no + 1) * span / n_bins).alias("upper_edge"),
        "n_rows",
    )


def box_statistics(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute exact quartiles, whiskers (the extreme values within the fences) and the outlier count per key."""
    values = df.select(*keys, value).dropna()
    quartiles = Lookup.of(exact_quantiles(values, keys, value, QUARTILES), keys)

    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    within_fences = col(value).between(
        col("q1") - fence_offset, col("q3") + fence_offset
    )
    return (
        lookup_join(values, [quartiles])
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(within_fences, col(value))).alias("whisker_low"),
            F.max(when(within_fences, col(value))).alias("whisker_high"),
            count_if(~within_fences).alias("n_outliers"),
        )
    )
