"""Run this package's NumPy and Arrow code as Arrow UDFs in the executors' Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from slotcast.llm.arrays import iter_slices
from slotcast.sources.shipping import ship_package


def map_slices(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to a non-null string or binary column in slices of bounded size.

    Working memory scales with the slice size (or a single value, if larger), regardless of the session's batch size.
    """
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    # Mark the UDF nondeterministic so Catalyst does not inline it into a downstream filter and evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)
