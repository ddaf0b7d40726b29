"""Baseline forecasts and backtests that use group means instead of tree models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit, sqrt, when

from slotcast.features import recipe
from slotcast.models.baselines import OutOfFoldMeans, LocationHourBaseline
from slotcast.models.reporting import blend_and_write
from slotcast.operators.folds import with_fold
from slotcast.operators.groupings import group_by_category
from slotcast.operators.lookup import Lookup, lookup_join
from slotcast.operators.metrics import (
    label_moments,
    r2_from_moments,
    score,
    constant_prediction_sse,
)
from slotcast.sources.storage import materialize, resolve_output_dir
from slotcast.sources.tables import read_table, spread

# Maps each group-mean learner to its grouping, in tie-breaking order.
GROUP_MEAN_LEARNERS = {
    "by_geo_hour": "geo_hour",
    "by_geo_timeslot": "geo_timeslot",
    "by_geo": "geo",
    "by_hour": "hour",
}


def _read_labelled_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_fold(
        recipe.prepare_labelled(spread(read_table(spark, data_dir, "traffic_train")))
    )


def _cross_validate_group_means(
    spark: SparkSession, data_dir: str
) -> tuple[OutOfFoldMeans, DataFrame]:
    train_df = _read_labelled_with_folds(spark, data_dir)
    means = OutOfFoldMeans.fit(
        train_df, recipe.groupings(*GROUP_MEAN_LEARNERS.values())
    )
    predictions = [
        means.out_of_fold(grouping).alias(name)
        for name, grouping in GROUP_MEAN_LEARNERS.items()
    ]
    return means, means.join(train_df).select("row_id", "fold", "demand", *predictions)


def baseline_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each test reading as the mean demand for its geohash and hour; ``basis`` records any fallback."""
    baseline = LocationHourBaseline.fit(read_table(spark, data_dir, "traffic_train"))
    forecast_df = baseline.predict(read_table(spark, data_dir, "traffic_test"))
    return forecast_df.select("row_id", "geohash", "hour", "prediction", "basis")


def group_mean_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold predictions of the four group-mean learners for every labelled training row."""
    return _cross_validate_group_means(spark, data_dir)[1]


def baseline_blend_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stage two with the group-mean learners: cross-validate, blend, and write the submission and summary."""
    means, oof_df = _cross_validate_group_means(spark, data_dir)
    test_df = read_table(spark, data_dir, "traffic_test")
    predictions = [
        means.fold_average(grouping).alias(name)
        for name, grouping in GROUP_MEAN_LEARNERS.items()
    ]
    forecast_df = means.join(recipe.prepare_readings(test_df)).select(
        "row_id", *predictions
    )
    output_path = resolve_output_dir(spark, output_dir, "baseline-blend")
    learners = list(GROUP_MEAN_LEARNERS)
    _, submission_df = blend_and_write(
        materialize(oof_df),
        forecast_df,
        test_df.select("row_id"),
        learners,
        output_path,
    )
    return submission_df


def _sum_over_prior_days(value: Column, keys: Sequence[str]) -> Column:
    day_window = Window.partitionBy(*keys).orderBy(col("day_no").cast("bigint"))
    return F.sum(value).over(day_window.rangeBetween(Window.unboundedPreceding, -1))


def _mean_over_prior_days(*keys: str) -> Column:
    n = col("n")
    return _sum_over_prior_days(n * col("mean"), keys) / _sum_over_prior_days(n, keys)


def daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the geohash-hour baseline, forecasting each day after the first from prior days.

    Rows with the same geohash, hour and day share a forecast, so running means and errors are computed from
    pre-aggregated moments. Each window partition therefore holds at most one row per hour and day.
    """
    train_df = recipe.prepare_labelled(read_table(spark, data_dir, "traffic_train"))
    moments = label_moments(col("demand"))
    # The only unpartitioned window is safe because its input has a single row per day.
    history_cols = {
        "n_history": _sum_over_prior_days(col("n"), []),
        "overall": _mean_over_prior_days(),
    }
    daily_df = materialize(
        train_df.groupBy("day_no")
        .agg(*moments)
        .withColumns(history_cols)
        .dropna(subset="n_history")
    )

    groups_df = train_df.groupBy("geohash", "hour", "day_no").agg(*moments)
    groups_df = groups_df.withColumn("by_cell", _mean_over_prior_days("geohash"))
    groups_df = groups_df.withColumn(
        "by_hour", when(isnotnull("hour"), _mean_over_prior_days("geohash", "hour"))
    )
    errors_df = (
        lookup_join(
            groups_df,
            [Lookup.of_stored(daily_df.select("day_no", "overall"), ["day_no"])],
        )
        .groupBy("day_no")
        .agg(
            F.sum(
                constant_prediction_sse(coalesce("by_hour", "by_cell", "overall"))
            ).alias("sse")
        )
    )
    scored_df = daily_df.join(errors_df, "day_no").withColumn(
        "r2", r2_from_moments(col("sse"))
    )
    return scored_df.select(
        "day_no",
        col("n").alias("n_rows"),
        "n_history",
        "r2",
        score(col("r2")).alias("score"),
    )


def forecast_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and RMSE of the out-of-fold geohash-hour baseline by weather, road type and lane count."""
    train_df = _read_labelled_with_folds(spark, data_dir)
    means = OutOfFoldMeans.fit(train_df, recipe.groupings("geo_hour", "geo"))
    prediction = coalesce(means.out_of_fold("geo_hour", "geo"), lit(0.0))
    errors_df = means.join(train_df).withColumn("error", prediction - col("demand"))
    error_aggs = avg("error").alias("mean_error"), sqrt(avg(col("error") ** 2)).alias(
        "rmse"
    )
    return group_by_category(errors_df, ["weather", "road_type", "lanes"], "error").agg(
        count("*").alias("n_rows"), *error_aggs
    )
