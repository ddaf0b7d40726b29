"""Definitions of the 75 features: their names, their order and how each is derived from a reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions import clock
from slotcast.functions.categorical import (
    equality_flag,
    geohash_prefix,
    membership_flag,
    ordinal_map,
)
from slotcast.functions.numeric import (
    bin_left_closed,
    bin_right_closed,
    cyclical_encode,
    finite,
)
from slotcast.functions.road import road_scores
from slotcast.operators.target import TargetEncoding

# Severity of each known weather category, the default for any other value, and the categories that count as bad.
WEATHER_SEVERITY = {"Sunny": 0, "Foggy": 1, "Rainy": 2, "Snowy": 3}
DEFAULT_WEATHER_SEVERITY = 1
BAD_WEATHER = ("Foggy", "Rainy", "Snowy")

# Bin edges, in degrees, between cold, cool, moderate and hot.
TEMPERATURE_BIN_EDGES = (10, 20, 30)

MODE_COLUMNS = ("road_type", "weather")
TEMPERATURE_KEYS = ("geohash", "hour", "weather")

# Grouping keys for dictionary encoding and target encoding.
GROUPINGS = {
    "geo": ("geohash",),
    "prefix4": ("prefix4",),
    "prefix5": ("prefix5",),
    "road": ("road_type",),
    "lanes": ("lanes",),
    "weather": ("weather",),
    "hour": ("hour",),
    "timeslot": ("time_slot",),
    "dow": ("day_of_week",),
    "geo_hour": ("geohash", "hour"),
    "geo_timeslot": ("geohash", "time_slot"),
    "geo_dow": ("geohash", "day_of_week"),
    "geo_road": ("geohash", "road_type"),
    "geo_weather": ("geohash", "weather"),
    "road_lanes": ("road_type", "lanes"),
    "road_weather": ("road_type", "weather"),
    "hour_weather": ("hour", "weather"),
}

# Features looked up in a dictionary, as feature name -> (grouping, dictionary column).
DICTIONARY_FEATURES = {
    "geo_frequency": ("geo", "n_rows"),
    "geohash_encoded": ("geo", "code"),
    "geohash_prefix_4_enc": ("prefix4", "code"),
    "geohash_prefix_5_enc": ("prefix5", "code"),
    "geo_hour_encoded": ("geo_hour", "code"),
    "geo_timeslot_encoded": ("geo_timeslot", "code"),
    "road_type_encoded": ("road", "code"),
    "road_lanes_encoded": ("road_lanes", "code"),
    "weather_encoded": ("weather", "code"),
    "geo_road_encoded": ("geo_road", "code"),
    "geo_weather_encoded": ("geo_weather", "code"),
    "road_weather_encoded": ("road_weather", "code"),
    "hour_weather_encoded": ("hour_weather", "code"),
    "geo_dow_encoded": ("geo_dow", "code"),
}

# Target-encoded features (statistics of demand in the training set) and their fallbacks.
TARGET_FEATURES = {
    "geo_demand_mean": TargetEncoding("geo", "mean"),
    "geo_demand_median": TargetEncoding("geo", "median"),
    "geo_demand_std": TargetEncoding("geo", "std", for_one_label=0.0),
    "geo_demand_count": TargetEncoding("geo", "count"),
    "geo_hour_demand_mean": TargetEncoding("geo_hour", "mean", parent="geo"),
    "geo_hour_demand_median": TargetEncoding("geo_hour", "median", parent="geo"),
    "geo_dow_demand_mean": TargetEncoding("geo_dow", "mean", parent="geo"),
    "road_demand_mean": TargetEncoding("road", "mean"),
    "road_demand_std": TargetEncoding("road", "std"),
    "weather_demand_mean": TargetEncoding("weather", "mean"),
    "weather_demand_std": TargetEncoding("weather", "std"),
    "geo_road_demand_mean": TargetEncoding("geo_road", "mean"),
    "geo_weather_demand_mean": TargetEncoding("geo_weather", "mean"),
    "hour_weather_demand_mean": TargetEncoding("hour_weather", "mean"),
    "road_weather_demand_mean": TargetEncoding("road_weather", "mean"),
    "hour_demand_mean": TargetEncoding("hour", "mean"),
    "hour_demand_std": TargetEncoding("hour", "std"),
    "hour_demand_median": TargetEncoding("hour", "median"),
    "timeslot_demand_mean": TargetEncoding("timeslot", "mean"),
    "timeslot_demand_median": TargetEncoding("timeslot", "median"),
    "dow_demand_mean": TargetEncoding("dow", "mean"),
    "dow_demand_median": TargetEncoding("dow", "median"),
    "lane_demand_mean": TargetEncoding("lanes", "mean"),
}

# All features, in the order used by the feature tables and the model's input vector.
FEATURES = tuple("""
    day_no lanes temperature
    hour minute minutes_since_midnight hour_sin hour_cos minute_sin minute_cos
    time_slot is_morning is_afternoon is_evening is_night is_rush_hour quarter_of_day
    day_of_week is_weekend dow_sin dow_cos day_normalized
    geo_frequency geohash_encoded geohash_prefix_4_enc geohash_prefix_5_enc geo_hour_encoded geo_timeslot_encoded
    geo_demand_mean geo_demand_median geo_demand_std geo_demand_count
    geo_hour_demand_mean geo_hour_demand_median geo_dow_demand_mean
    road_type_encoded large_vehicles_binary landmarks_binary road_capacity landmark_lane_interaction
    road_complexity road_lanes_encoded road_demand_mean road_demand_std
    temp_bin temp_category temp_squared temp_normalized
    weather_foggy weather_rainy weather_snowy weather_sunny weather_encoded weather_severity is_bad_weather
    weather_demand_mean weather_demand_std
    geo_road_encoded geo_weather_encoded road_weather_encoded road_type_lanes hour_weather_encoded geo_dow_encoded
    geo_road_demand_mean geo_weather_demand_mean hour_weather_demand_mean road_weather_demand_mean
    hour_demand_mean hour_demand_std hour_demand_median timeslot_demand_mean timeslot_demand_median
    dow_demand_mean dow_demand_median lane_demand_mean
    """.split())

# The same features, grouped by feature family.
FEATURE_FAMILIES = {
    name: tuple(features.split())
    for name, features in {
        "time": """hour minute minutes_since_midnight hour_sin hour_cos minute_sin minute_cos time_slot
            is_morning is_afternoon is_evening is_night is_rush_hour quarter_of_day""",
        "day": "day_no day_of_week is_weekend dow_sin dow_cos day_normalized",
        "location_codes": """geo_frequency geohash_encoded geohash_prefix_4_enc geohash_prefix_5_enc
            geo_hour_encoded geo_timeslot_encoded""",
        "location_demand": """geo_demand_mean geo_demand_median geo_demand_std geo_demand_count
            geo_hour_demand_mean geo_hour_demand_median geo_dow_demand_mean""",
        "road": """lanes road_type_encoded large_vehicles_binary landmarks_binary road_capacity
            landmark_lane_interaction road_complexity road_lanes_encoded road_type_lanes
            road_demand_mean road_demand_std""",
        "temperature": "temperature temp_bin temp_category temp_squared temp_normalized",
        "weather": """weather_foggy weather_rainy weather_snowy weather_sunny weather_encoded weather_severity
            is_bad_weather weather_demand_mean weather_demand_std""",
        "interaction_codes": """geo_road_encoded geo_weather_encoded road_weather_encoded hour_weather_encoded
            geo_dow_encoded""",
        "interaction_demand": """geo_road_demand_mean geo_weather_demand_mean hour_weather_demand_mean
            road_weather_demand_mean""",
        "aggregate": """hour_demand_mean hour_demand_std hour_demand_median timeslot_demand_mean
            timeslot_demand_median dow_demand_mean dow_demand_median lane_demand_mean""",
    }.items()
}

KNOWN_WEATHER_FLAGS = {
    f"weather_{category.lower()}": category for category in WEATHER_SEVERITY
}


def groupings(*names: str) -> dict[str, tuple[str, ...]]:
    """Return the key columns of each named grouping."""
    return {name: GROUPINGS[name] for name in names}


def prepare_readings(readings: DataFrame) -> DataFrame:
    """Add the grouping key columns and replace non-finite measurements with null."""
    hour, minute = clock.parse_clock(F.col("clock"))
    columns = {
        name: finite(F.col(name))
        for name in ("demand", "temperature")
        if name in readings.columns
    }
    columns.update(
        hour=hour,
        minute=minute,
        day_of_week=clock.day_of_week(F.col("day_no")),
        prefix4=geohash_prefix(F.col("geohash"), 4),
        prefix5=geohash_prefix(F.col("geohash"), 5),
    )
    return readings.withColumns(columns).withColumn(
        "time_slot", clock.time_slot(F.col("hour"))
    )


def filter_labelled(readings: DataFrame) -> DataFrame:
    """Return the raw readings that have a finite demand."""
    return readings.filter(finite(F.col("demand")).isNotNull())


def prepare_labelled(readings: DataFrame) -> DataFrame:
    """Filter to readings with a finite demand and prepare them."""
    return prepare_readings(filter_labelled(readings))


def time_columns() -> dict[str, Column]:
    """Return the time-of-day and day-of-week feature expressions for prepared readings."""
    hour = F.col("hour")
    minute = F.col("minute")
    weekday = F.col("day_of_week")
    columns = {
        "minutes_since_midnight": clock.minutes_since_midnight(hour, minute),
        **clock.daypart_flags(hour),
        "is_rush_hour": clock.rush_hour_flag(hour),
        "quarter_of_day": clock.quarter_of_day(hour),
        "is_weekend": membership_flag(weekday, clock.WEEKEND_DAYS),
    }
    for prefix, col, period in (
        ("hour", hour, 24),
        ("minute", minute, 60),
        ("dow", weekday, 7),
    ):
        columns[f"{prefix}_sin"], columns[f"{prefix}_cos"] = cyclical_encode(
            col, period
        )
    return columns


def road_columns() -> dict[str, Column]:
    """Return the road flag and score expressions."""
    large_vehicles = equality_flag(F.col("large_vehicles"), "Allowed")
    landmarks = equality_flag(F.col("landmarks"), "Yes")
    return {
        "large_vehicles_binary": large_vehicles,
        "landmarks_binary": landmarks,
        **road_scores(F.col("lanes"), large_vehicles, landmarks),
    }


def temperature_columns() -> dict[str, Column]:
    """Return binned and squared temperature for prepared readings. The two binnings differ only at bin edges."""
    temperature = F.col("temperature")
    return {
        "temp_bin": bin_right_closed(temperature, TEMPERATURE_BIN_EDGES),
        "temp_category": bin_left_closed(temperature, TEMPERATURE_BIN_EDGES),
        "temp_squared": temperature * temperature,
    }


def weather_columns() -> dict[str, Column]:
    """Return the weather flag and severity expressions."""
    weather = F.col("weather")
    return {
        **{
            flag: equality_flag(weather, category)
            for flag, category in KNOWN_WEATHER_FLAGS.items()
        },
        "weather_severity": ordinal_map(
            weather, WEATHER_SEVERITY, DEFAULT_WEATHER_SEVERITY
        ),
        "is_bad_weather": membership_flag(weather, BAD_WEATHER),
    }


def row_columns() -> dict[str, Column]:
    """Return all feature expressions for prepared readings that need no fitted state."""
    return {
        **time_columns(),
        **road_columns(),
        **temperature_columns(),
        **weather_columns(),
    }
