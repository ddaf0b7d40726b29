"""Input tables and their explicit schemas. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

READING_TYPES = {
    "row_id": "bigint",
    "geohash": "string",
    "day_no": "int",
    "clock": "string",
    "demand": "double",
    "road_type": "string",
    "lanes": "int",
    "large_vehicles": "string",
    "landmarks": "string",
    "temperature": "double",
    "weather": "string",
}
READING_COLUMNS = tuple(READING_TYPES)
READING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in READING_TYPES.items())

SCHEMAS = {
    "traffic_train": READING_SCHEMA,
    "traffic_test": ", ".join(
        f"{name} {dtype}" for name, dtype in READING_TYPES.items() if name != "demand"
    ),
    "traffic_feed": f"message_id bigint, received_at timestamp_ntz, {READING_SCHEMA}",
    "blend_labels": "sample_id bigint, fold int, demand double",
    "blend_oof": "sample_id bigint, model_name string, prediction double",
    "blend_test": "target_id bigint, model_name string, fold int, prediction double",
    "submission_template": "target_id bigint, demand double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def union_tagged(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train (``is_train`` = 1) and test (0) by column name. Test rows always have a null label."""
    tagged_train = train_df.select(lit(1).alias("is_train"), "*")
    tagged_test = test_df.drop("demand").select(lit(0).alias("is_train"), "*")
    return tagged_train.unionByName(tagged_test, allowMissingColumns=True)


def split_train_test(tagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``union_tagged`` back into train and test DataFrames."""
    is_train = col("is_train") == 1
    return tagged_df.where(is_train).drop("is_train"), tagged_df.where(~is_train).drop(
        "is_train", "demand"
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test readings into one DataFrame tagged with ``is_train``."""
    return union_tagged(
        read_table(spark, data_dir, "traffic_train"),
        read_table(spark, data_dir, "traffic_test"),
    )


def read_deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed as a batch, deduplicating redelivered messages by ``message_id``."""
    return read_table(spark, data_dir, "traffic_feed").dropDuplicates(["message_id"])


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits evenly across cores, since most such splits contain no row group.

    A scan with several splits per core is returned unchanged, so large inputs are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < 3 * n_cores else df
