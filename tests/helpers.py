"""Shared test helpers for accessing sample tables, querying DuckDB and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from slotcast.plans.sql_equivalents import get_equivalent_sql, prepend_shared_views

TOLERANCE = 1e-9


def get_sample_dir(scale: str) -> str:
    """Return the directory of the sample tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def read_shared_view(data_dir: str | Path, name: str) -> pd.DataFrame:
    """Read one of the views shared by the DuckDB queries into a pandas DataFrame."""
    return (
        connect_duckdb(data_dir).sql(prepend_shared_views(f"SELECT * FROM {name}")).df()
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by exact-valued columns first, so floating-point error cannot reorder them."""
    is_inexact = [
        pa.types.is_floating(dtype) or pa.types.is_list(dtype)
        for dtype in table.schema.types
    ]
    sort_indices = sorted(range(len(is_inexact)), key=is_inexact.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right


def _normalize_type(kind: pa.DataType) -> str:
    return f"list<{kind.value_type}>" if pa.types.is_list(kind) else str(kind)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ by ``TOLERANCE``."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            mismatches = [
                cell
                for cell in zip(
                    actual.column_names, actual_row, expected_row, strict=True
                )
                if not _values_equal(*cell[1:])
            ]
            assert (
                not mismatches
            ), f"{mismatches} in the row that starts with {expected_row[:3]}"


def assert_matches_sql(result: DataFrame, job, data_dir: str | Path) -> None:
    """Assert that the result matches the job's equivalent DuckDB query over the same tables."""
    assert_tables_equal(
        result.toArrow(),
        connect_duckdb(data_dir).sql(get_equivalent_sql(job)).to_arrow_table(),
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(watch: Callable[[DataFrame], None]) -> Iterator[None]:
    """Intercept writes within the block, calling ``watch`` on each DataFrame before it is written."""

    def wrap_write(write: Callable) -> Callable:
        return lambda writer, *args, **kwargs: (
            watch(writer._df),
            write(writer, *args, **kwargs),
        )[1]

    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name))
        for name in ("parquet", "csv", "save")
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        yield
