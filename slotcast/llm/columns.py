"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, make_valid_utf8


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def int_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array for lookups by index, serialized as a single JSON literal regardless of length."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<bigint>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: df[temp_name][name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's ``spark.sql.shuffle.partitions`` setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
