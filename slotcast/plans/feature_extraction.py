"""Stage one: jobs that build the full feature tables or a single feature family.

Every job returns one row per train (``is_train`` = 1) and test (``is_train`` = 0) reading. Imputation,
scaling and encoding are fitted on both tables. Demand statistics are fitted on the finite train labels,
including each row's own label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotcast.features.model import FeatureModel
from slotcast.features.recipe import FEATURE_FAMILIES
from slotcast.features.tables import NON_FEATURE_COLUMNS, FeatureTables, pack_features
from slotcast.functions.categorical import one_hot
from slotcast.sources.storage import resolve_output_dir, save_table
from slotcast.sources.tables import read_readings

ROW_KEY = ("is_train", "row_id")


def _derive_feature_family(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    readings = read_readings(spark, data_dir)
    return FeatureModel.fit(readings, FEATURE_FAMILIES[family]).transform(
        readings, ROW_KEY
    )


def extract_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive all 75 features as doubles, save the train and test tables, and return their union."""
    run_dir = resolve_output_dir(spark, output_dir, "features")
    return FeatureTables.build(
        read_readings(spark, data_dir), f"{run_dir}/features"
    ).tagged()


def feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the feature tables and return one array of finite feature values per row. Missing labels stay null."""
    run_dir = resolve_output_dir(spark, output_dir, "features")
    tables = FeatureTables.build(read_readings(spark, data_dir), f"{run_dir}/features")
    return pack_features(tables.tagged(), tables.features, NON_FEATURE_COLUMNS)


def observed_weather_feature_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``feature_vectors``, but with one flag per observed weather value instead of the default four."""
    readings = read_readings(spark, data_dir)
    run_dir = resolve_output_dir(spark, output_dir, "features")
    model = FeatureModel.fit(readings).with_observed_weather()
    tables = FeatureTables.build(readings, f"{run_dir}/features", model=model)
    return pack_features(tables.tagged(), tables.features, NON_FEATURE_COLUMNS)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``clock`` column and derive time-of-day features from it."""
    return _derive_feature_family(spark, data_dir, "time")


def day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weekday, weekend and cyclical features from the day number, and scale the day number to [0, 1)."""
    return _derive_feature_family(spark, data_dir, "day")


def location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the cell's frequency and encodings of the cell, its parent cells and cell-by-time keys."""
    return _derive_feature_family(spark, data_dir, "location_codes")


def location_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive demand statistics per cell, cell-hour and cell-weekday; the last two fall back to the cell level."""
    return _derive_feature_family(spark, data_dir, "location_demand")


def road_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive road flags, capacity scores, road encodings and demand statistics per road type."""
    return _derive_feature_family(spark, data_dir, "road")


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperature and derive its binned, squared and standardised features."""
    return _derive_feature_family(spark, data_dir, "temperature")


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive flags, encoding and severity from the imputed weather, plus demand statistics per weather category."""
    return _derive_feature_family(spark, data_dir, "weather")


def interaction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode five feature crosses of cell, road, weather, hour and weekday as dense codes."""
    return _derive_feature_family(spark, data_dir, "interaction_codes")


def interaction_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive mean demand for four pairs of cell, road, hour and weather; unseen pairs fall back to the global mean."""
    return _derive_feature_family(spark, data_dir, "interaction_demand")


def period_lane_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive demand statistics by hour, time slot, weekday and lane count, with exact medians of very large groups."""
    return _derive_feature_family(spark, data_dir, "aggregate")


def one_hot_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the imputed weather over all observed values, and save their indices to ``vocabulary``."""
    readings = read_readings(spark, data_dir)
    model = FeatureModel.fit(readings, ["weather_encoded"])
    vocabulary = (
        model.dictionaries.entries.select("code", "entry")
        .toDF("position", "weather")
        .orderBy("position")
    )
    vocab_size = save_table(
        vocabulary, f"{resolve_output_dir(spark, output_dir, 'one-hot')}/vocabulary"
    ).count()
    encoded_df = model.transform(readings, [*ROW_KEY, "weather"])
    return encoded_df.select(
        *ROW_KEY,
        "weather",
        one_hot(col("weather_encoded"), vocab_size).alias("one_hot"),
    )
