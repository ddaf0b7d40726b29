"""Profiles of the readings, and the tables behind the exploratory charts. Nothing is filled here."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    log1p,
    row_number,
    try_divide,
    when,
)

from slotcast.features import recipe
from slotcast.features.model import FeatureModel
from slotcast.features.tables import feature_table, store_packed
from slotcast.functions.clock import is_valid_hour, quarter_hour_slot
from slotcast.functions.numeric import finite
from slotcast.models.effects import fit_two_way_effects
from slotcast.operators.correlation import correlation_matrix, pairwise_correlations
from slotcast.operators.distribution import QUARTILES, box_statistics, histogram
from slotcast.operators.groupings import group_by_category, stack_groupings
from slotcast.operators.metrics import desc_by_metric
from slotcast.operators.quantiles import approximate_quantile, exact_quantiles
from slotcast.session import concurrently
from slotcast.sources.storage import resolve_output_dir, save_table
from slotcast.sources.tables import read_readings, read_table, create_small_df, spread

NUMERIC_COLUMNS = ("demand", "day_no", "hour", "minute", "lanes", "temperature")
ROAD_ATTRIBUTES = ("road_type", "lanes", "large_vehicles", "landmarks")
AREA_LEVELS = {"prefix4": ("prefix4",), "prefix5": ("prefix5",), "cell": ("geohash",)}


def _read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe.prepare_labelled(read_table(spark, data_dir, "traffic_train"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, distinct cells and times, and day and clock ranges of ``train``, ``test`` and ``all`` readings."""
    readings = recipe.prepare_readings(read_readings(spark, data_dir))
    side = explode(
        array(when(col("is_train") == 1, "train").otherwise("test"), lit("all"))
    )
    rows = readings.select(
        side.alias("side"), "is_train", "geohash", "day_no", "hour", "minute"
    )
    every_side = create_small_df(
        spark, [("train",), ("test",), ("all",)], "side string"
    )
    ranges = [
        extreme(column).alias(f"{prefix}_{name}")
        for name, column in (("day", "day_no"), ("hour", "hour"), ("minute", "minute"))
        for prefix, extreme in (("min", F.min), ("max", F.max))
    ]
    return (
        rows.unionByName(every_side, allowMissingColumns=True)
        .groupBy("side")
        .agg(
            count("is_train").alias("n_rows"),
            count_distinct("geohash").alias("n_geohashes"),
            (count("is_train") - count("hour")).alias("n_bad_clocks"),
            count_distinct("hour", "minute").alias("n_times"),
            *ranges,
        )
    )


def _count_missing_and_distinct(table: DataFrame, side: str) -> DataFrame:
    # Adding 0.0 turns -0.0 into 0.0, so that equal numbers have equal text.
    texts = [
        (finite(col(name)) + 0.0 if kind == "double" else col(name))
        .cast("string")
        .alias(name)
        for name, kind in table.dtypes
    ]
    cells = (
        spread(table).select(*texts).unpivot([], table.columns, "column_name", "value")
    )
    values = cells.groupBy("column_name", "value").count()
    every_column = create_small_df(
        table.sparkSession,
        [(name, None, 0) for name in table.columns],
        values.schema.toDDL(),
    )
    n_missing = F.sum(when(isnull("value"), col("count")).otherwise(0))
    return (
        values.union(every_column)
        .groupBy(lit(side).alias("side"), "column_name")
        .agg(
            n_missing.alias("n_missing"),
            try_divide(100.0 * n_missing, F.sum("count")).alias("missing_percent"),
            count("value").alias("n_distinct"),
        )
    )


def missing_and_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column of train and test: the null or non-finite values, and the exact count of distinct others."""
    train, test = (
        _count_missing_and_distinct(
            read_table(spark, data_dir, f"traffic_{side}"), side
        )
        for side in ("train", "test")
    )
    return train.union(test)


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution of demand in 50 equal bins."""
    return histogram(_read_labelled(spark, data_dir), "demand")


def log_demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution of ln(1 + demand) in 50 equal bins."""
    return histogram(
        _read_labelled(spark, data_dir).select(log1p("demand").alias("log_demand")),
        "log_demand",
    )


def demand_box_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box plot figures of demand for each weather."""
    return box_statistics(_read_labelled(spark, data_dir), ["weather"], "demand")


def approx_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of demand per weather from a single pass, within 0.1% in rank, with exact count and extremes."""
    quartiles = approximate_quantile("demand", list(QUARTILES.values()))
    return (
        _read_labelled(spark, data_dir)
        .dropna(subset="weather")
        .groupBy("weather")
        .agg(
            count("*").alias("n_rows"),
            F.min("demand").alias("demand_min"),
            *(
                quartiles[position].alias(name)
                for position, name in enumerate(QUARTILES)
            ),
            F.max("demand").alias("demand_max"),
        )
    )


def mean_demand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per road type, lane count, large-vehicle access and landmark value."""
    grouped = group_by_category(
        _read_labelled(spark, data_dir), ROAD_ATTRIBUTES, "demand"
    )
    return grouped.agg(count("*").alias("n_rows"), avg("demand").alias("demand_mean"))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations among demand and the raw numeric columns, each pair over the train rows that have both."""
    return pairwise_correlations(
        recipe.prepare_readings(read_table(spark, data_dir, "traffic_train")),
        NUMERIC_COLUMNS,
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations among demand and all 75 features (nulls as 0), to find strong and redundant features."""
    readings = read_readings(spark, data_dir)
    model = FeatureModel.fit(readings)
    table = feature_table(model, recipe.filter_labelled(readings))
    names = ["demand", *model.features]
    return correlation_matrix(store_packed(table, names, []), "features", names)


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and day, over train and test: how many of the 96 quarter-hour slots are reported, and how cleanly."""
    slot = quarter_hour_slot(col("hour"), col("minute")).alias("slot")
    per_slot = (
        recipe.prepare_readings(read_readings(spark, data_dir))
        .groupBy("geohash", "day_no", slot)
        .count()
    )
    return per_slot.groupBy("geohash", "day_no").agg(
        F.sum("count").alias("n_rows"),
        count("slot").cast("int").alias("n_slots"),
        F.sum(when(isnull("slot"), col("count")).otherwise(0)).alias("n_off_slot"),
        count_if(isnotnull("slot") & (col("count") > 1))
        .cast("int")
        .alias("n_shared_slots"),
    )


def area_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, cells, and mean and exact median demand for each cell and its two levels of parent cells."""
    train = recipe.prepare_labelled(
        spread(read_table(spark, data_dir, "traffic_train"))
    )
    area = ["grouping_name", "key_1"]
    figures = [count("*").alias("n_rows"), avg("demand").alias("demand_mean")]
    stacked = stack_groupings(train, AREA_LEVELS, ["demand"])
    demand = exact_quantiles(
        stacked, area, "demand", {"demand_median": 0.5}, aggregates=figures
    )
    cells = train.select("geohash", "prefix4", "prefix5").distinct()
    cell_counts = stack_groupings(cells, AREA_LEVELS, []).groupBy(*area).count()
    rollup = demand.join(cell_counts, area).select(
        *area, "n_rows", "count", "demand_mean", "demand_median"
    )
    return rollup.withColumnsRenamed(
        {"grouping_name": "area_level", "key_1": "area", "count": "n_cells"}
    )


def busiest_locations_by_hour(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """The ``k`` cells with the highest mean demand in each hour of the day; ties go to the smaller geohash."""
    means = (
        _read_labelled(spark, data_dir)
        .filter(is_valid_hour(col("hour")))
        .groupBy("hour", "geohash")
        .agg(count("*").alias("n_rows"), avg("demand").alias("demand_mean"))
    )
    # Spark applies a rank filter before the shuffle too, so each task sends only its k best cells per hour.
    rank_no = row_number().over(
        Window.partitionBy("hour").orderBy(desc_by_metric("demand_mean"), "geohash")
    )
    ranked = means.select(
        "hour", rank_no.alias("rank_no"), "geohash", "n_rows", "demand_mean"
    )
    return ranked.filter(col("rank_no") <= k)


def location_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of demand is due to the cell and how much to the hour, though cells report at different hours."""
    return fit_two_way_effects(
        _read_labelled(spark, data_dir).filter(is_valid_hour(col("hour")))
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables behind the three exploratory charts, and return all their figures in one long table.

    ``item`` names a table's row, such as a bin, a weather or a pair of columns.
    """
    folder = resolve_output_dir(spark, output_dir, "exploration")
    tables = [
        ("demand_distribution", demand_histogram, ["bin_no"]),
        ("demand_distribution", log_demand_histogram, ["bin_no"]),
        ("demand_distribution", demand_box_by_weather, ["weather"]),
        (
            "demand_by_road_attributes",
            mean_demand_by_category,
            ["column_name", "category"],
        ),
        ("correlations", numeric_correlations, ["column_a", "column_b"]),
    ]

    def write(
        chart: str, job: Callable[[SparkSession, str], DataFrame], keys: list[str]
    ) -> DataFrame:
        table = save_table(job(spark, data_dir), f"{folder}/{job.__name__}")
        labels = [lit(chart).alias("chart"), lit(job.__name__).alias("table_name")]
        figures = [
            col(name).cast("double").alias(name)
            for name in table.columns
            if name not in keys
        ]
        return table.unpivot(
            [*labels, concat_ws(" / ", *keys).alias("item")], figures, "figure", "value"
        )

    return reduce(
        DataFrame.union,
        concurrently(spark, [partial(write, *table) for table in tables]),
    )
