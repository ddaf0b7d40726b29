"""Imputation jobs for road type, weather and temperature. Fill values are fitted on train and test together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, isnotnull, isnull, lit, when

from slotcast.features import recipe
from slotcast.features.model import FeatureModel
from slotcast.operators.impute import HierarchicalMedianImputer, fill_modes, fit_modes
from slotcast.sources.storage import (
    materialize,
    resolve_output_dir,
    read_json,
    write_json,
)
from slotcast.sources.tables import read_deduplicated_messages, read_readings, spread


def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing road type and weather with their modes, and flag the imputed rows."""
    readings = read_readings(spark, data_dir)
    modes = fit_modes(readings, recipe.MODE_COLUMNS)
    imputed_flags = [
        (isnull(column) & lit(column in modes)).alias(f"{column}_filled")
        for column in recipe.MODE_COLUMNS
    ]
    return fill_modes(
        readings.select("is_train", "row_id", *recipe.MODE_COLUMNS, *imputed_flags),
        modes,
    )


def _fill_temperatures(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    readings = read_readings(spark, data_dir)
    imputed_df = FeatureModel.fit(readings, ["temperature"], exact).fill(readings)
    return imputed_df.select("is_train", "row_id", "temperature", "fill_level")


def impute_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures with exact medians, and record the fallback level used for each row.

    ``fill_level`` is 0 if the value was present. Otherwise it identifies the median used: 1 by cell, hour and
    weather, 2 by hour and weather, 3 by weather, 4 global.
    """
    return _fill_temperatures(spark, data_dir, exact=True)


def approx_impute_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``impute_temperature``, but with single-pass approximate medians (0.1% rank error)."""
    return _fill_temperatures(spark, data_dir, exact=False)


def impute_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the fitted modes and medians, then reload them to impute missing values in the feed messages."""
    imputer_dir = resolve_output_dir(spark, output_dir, "fills")
    fit_df = recipe.prepare_readings(spread(read_readings(spark, data_dir)))
    fit_df = materialize(
        fit_df.select("road_type", "temperature", *recipe.TEMPERATURE_KEYS)
    )
    modes = fit_modes(fit_df, recipe.MODE_COLUMNS)
    write_json(spark, f"{imputer_dir}/modes.json", modes)
    imputer = HierarchicalMedianImputer.fit(
        fill_modes(fit_df, modes), "temperature", recipe.TEMPERATURE_KEYS
    )
    imputer.save(spark, f"{imputer_dir}/temperature")

    messages = fill_modes(
        recipe.prepare_readings(read_deduplicated_messages(spark, data_dir)),
        read_json(spark, f"{imputer_dir}/modes.json"),
    )
    imputed_df = HierarchicalMedianImputer.load(
        spark, f"{imputer_dir}/temperature"
    ).fill(messages)
    return imputed_df.select(
        "message_id", "road_type", "weather", "temperature", "fill_level"
    )


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per imputed column, the values that were present, imputed by each method, or left missing."""
    readings = read_readings(spark, data_dir)
    model = FeatureModel.fit(readings, ["temperature"])
    columns_with_mode = {*model.modes, *fit_modes(readings, ["road_type"])}
    for column in recipe.MODE_COLUMNS:
        source = when(isnotnull(column), "present").when(
            lit(column in columns_with_mode), "mode"
        )
        readings = readings.withColumn(f"{column}_source", source)
    level_names = [
        "present",
        "geo_hour_weather_median",
        "hour_weather_median",
        "weather_median",
        "overall_median",
    ]
    imputed_df = model.fill(readings).withColumn(
        "temperature_source", get(lit(level_names), "fill_level")
    )

    source_cols = [
        col(f"{column}_source").alias(column)
        for column in (*recipe.MODE_COLUMNS, "temperature")
    ]
    unpivoted_df = imputed_df.unpivot([], source_cols, "column_name", "source").fillna(
        {"source": "missing"}
    )
    return unpivoted_df.groupBy("column_name", "source").agg(count("*").alias("n_rows"))
