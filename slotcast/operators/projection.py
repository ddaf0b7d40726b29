"""Codegen barriers that keep wide projections and long join chains fast.

Whole-stage codegen fuses adjacent operators into one generated method. The JVM does not JIT-compile methods
over 8 KB, so they run many times slower. A projection containing a lambda is compiled separately, in small methods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def fusion_barrier_sql(value: str) -> str:
    """Wrap the cheap SQL expression ``value`` in a no-op lambda to exclude its projection from whole-stage codegen."""
    return f"transform(array({value}), value -> value)[0]"


def prevent_projection_fusion(df: DataFrame) -> DataFrame:
    """Return the same data, with the last projection compiled separately from adjacent operators."""
    last_column = df.columns[-1]
    return df.withColumn(last_column, expr(fusion_barrier_sql(f"`{last_column}`")))
