"""Stack several groupings of one table into long format so that they share a single shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, stack

from slotcast.operators.lookup import Lookup

# Maps each grouping name to its key columns (at most two).
Groupings = Mapping[str, Sequence[str]]

GROUP_KEYS = ("grouping_name", "key_1", "key_2")
OVERALL = "all"


def stack_groupings(
    df: DataFrame, groupings: Groupings, keep_columns: Sequence[str | Column]
) -> DataFrame:
    """Return one row per input row and grouping, with ``GROUP_KEYS`` and ``keep_columns``.

    Keys are cast to strings, and unused keys are empty. A row is excluded from any grouping in which it has a null key.
    """
    stack_args = []
    for name, keys in groupings.items():
        if len(keys) > 2:
            raise ValueError(f"Grouping {name!r} has more than two keys.")
        stack_args += [
            lit(name),
            *(col(key).cast("string") for key in keys),
            *[lit("")] * (2 - len(keys)),
        ]
    stacked = df.select(
        stack(lit(len(groupings)), *stack_args).alias(*GROUP_KEYS), *keep_columns
    )
    return stacked.dropna(subset=GROUP_KEYS)


def group_by_category(df: DataFrame, columns: Sequence[str], value: str) -> GroupedData:
    """Group ``value`` by ``column_name`` and ``category``, which holds each column's non-null values as strings."""
    stacked = stack_groupings(df, {column: (column,) for column in columns}, [value])
    return stacked.groupBy(
        col("grouping_name").alias("column_name"), col("key_1").alias("category")
    )


def build_grouping_lookup(
    table: DataFrame,
    name: str,
    keys: Sequence[str],
    value_columns: Mapping[str, str],
    n_bytes: int,
    within: Sequence[str] = (),
) -> Lookup:
    """Build a lookup from one grouping of a long-format table. ``value_columns`` maps output to source column names."""
    grouping_df = table.filter(col("grouping_name") == name).select(
        *(col(column).cast("string") for column in within),
        *GROUP_KEYS[1 : 1 + len(keys)],
        *value_columns.values(),
    )
    return Lookup(
        grouping_df.toDF(*within, *keys, *value_columns), (*within, *keys), n_bytes
    )
