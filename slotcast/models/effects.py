"""Least-squares decomposition of demand into an overall mean, a location effect and an hour effect."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, posexplode, when

from slotcast.functions.numeric import total
from slotcast.sources.storage import materialize
from slotcast.sources.tables import create_small_df

_HOURS = range(24)
_SCHEMA = "factor string, factor_value string, n_rows bigint, effect double"


def fit_two_way_effects(labelled_df: DataFrame) -> DataFrame:
    """Fit location and hour fixed effects, each centered to a row-weighted mean of 0.

    Input rows must have a non-null demand and an hour from 0 to 23.

    Given the hour effects, a location's effect is its mean residual. Substituting this leaves 24 normal
    equations whose coefficients are sums over locations, so one pass over the data gives an exact fit
    for any number of locations.
    """
    spark = labelled_df.sparkSession
    demand_by_hour = [when(col("hour") == hour, col("demand")) for hour in _HOURS]
    location_stats = materialize(
        labelled_df.groupBy("geohash").agg(
            F.count("*").alias("n_rows"),
            avg("demand").alias("mean"),
            array(*map(F.count, demand_by_hour)).alias("counts"),
            array(*map(F.sum, demand_by_hour)).alias("sums"),
        )
    )

    hour_fractions = [col("counts")[hour] / col("n_rows") for hour in _HOURS]
    count = col("count")
    demand_sum = get("sums", "hour")
    equations = (
        location_stats.select("*", posexplode("counts").alias("hour", "count"))
        .filter(count > 0)
        .groupBy("hour")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(demand_sum).alias("demand_sum"),
            F.sum(demand_sum - count * col("mean")).alias("residual"),
            array(*(F.sum(count * fraction) for fraction in hour_fractions)).alias(
                "overlap"
            ),
        )
        .collect()
    )
    if not equations:
        return create_small_df(spark, [], _SCHEMA)

    hours, n_rows, demand_sums, residuals, overlaps = (
        np.array(column) for column in zip(*equations, strict=True)
    )
    # Scale the diagonal count matrix to the identity so that sparse and dense hours are solved with equal precision.
    scale = np.sqrt(n_rows)
    system = np.eye(len(hours)) - overlaps[:, hours] / np.outer(scale, scale)
    eigvals, eigvecs = np.linalg.eigh(system)
    # Drop unidentifiable directions, such as a constant shift between the hour and location effects.
    identifiable = eigvals > 1e-12
    effects = (
        eigvecs[:, identifiable]
        @ (eigvecs[:, identifiable].T @ (residuals / scale) / eigvals[identifiable])
        / scale
    )
    effects -= np.average(effects, weights=n_rows)
    overall_mean = float(demand_sums.sum() / n_rows.sum())

    hour_effects = list(
        zip(hours.tolist(), n_rows.tolist(), effects.tolist(), strict=True)
    )
    mean_hour_effect = total(
        hour_fractions[hour] * effect for hour, _, effect in hour_effects
    )
    effect_rows = [
        ("all", "", int(n_rows.sum()), overall_mean),
        *(("hour", str(hour), n, effect) for hour, n, effect in hour_effects),
    ]
    location_effects = location_stats.select(
        lit("geo"), "geohash", "n_rows", col("mean") - overall_mean - mean_hour_effect
    )
    return create_small_df(spark, effect_rows, _SCHEMA).union(location_effects)
