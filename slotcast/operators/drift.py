"""Drift detection: compare the distributions of many numeric features between two tables, without sorting either."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, lit, posexplode

from slotcast.operators.quantiles import approximate_quantile
from slotcast.sources.tables import create_small_df

# Values within this tolerance of the train range count as in range.
RANGE_TOLERANCE = 1e-9

# Including the sketch error, this grid estimates each CDF to within 0.002 and the KS distance to within 0.004.
_QUANTILE_PROBABILITIES = [(i + 0.5) / 500 for i in range(500)]

_SCHEMA = "feature string, train_mean double, test_mean double, n_outside bigint, ks_distance double"


def compare_distributions(
    train: DataFrame, test: DataFrame, array_column: str, feature_names: Sequence[str]
) -> DataFrame:
    """Return each feature's exact means, count of test rows outside the train range, and Kolmogorov-Smirnov distance.

    ``array_column`` must hold one finite value per feature. Each input is scanned once. The result is empty
    if either input is empty.
    """
    spark = train.sparkSession

    def collect_feature_stats(df: DataFrame, *aggregates: Column) -> Iterator[tuple]:
        """Return one tuple per statistic across all features: means, evenly spaced quantiles, then ``aggregates``."""
        grouped = df.select(
            posexplode(array_column).alias("position", "value")
        ).groupBy("position")
        stats = grouped.agg(
            avg("value"),
            approximate_quantile("value", _QUANTILE_PROBABILITIES).alias("sample"),
            *aggregates,
        )
        return zip(*(row[1:] for row in sorted(stats.collect())), strict=True)

    if train.isEmpty() or test.isEmpty():
        return create_small_df(spark, [], _SCHEMA)
    train_means, train_quantiles, train_mins, train_maxes = collect_feature_stats(
        train, F.min("value"), F.max("value")
    )
    low, high = (
        lit(list(bounds))[col("position")] for bounds in (train_mins, train_maxes)
    )
    is_outside = greatest(low - col("value"), col("value") - high) > RANGE_TOLERANCE
    test_means, test_quantiles, n_outside = collect_feature_stats(
        test, count_if(is_outside)
    )
    distances = map(_ks_distance, train_quantiles, test_quantiles)
    return create_small_df(
        spark,
        list(
            zip(
                feature_names,
                train_means,
                test_means,
                n_outside,
                distances,
                strict=True,
            )
        ),
        _SCHEMA,
    )


def _ks_distance(first: list[float], second: list[float]) -> float:
    """Return the maximum absolute difference between the empirical CDFs of two samples."""
    cdfs = [
        np.searchsorted(sorted(sample), first + second, "right") / len(sample)
        for sample in (first, second)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())
