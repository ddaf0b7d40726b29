"""Numeric cleaning, parsing, binning and scaling."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, cos, lit, pmod, rint, sin, when

# Number formats in the source data: ASCII digits, an optional sign and optional surrounding spaces.
INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"

# Added to the standard deviation so that a constant column scales to 0.
STD_EPSILON = 1e-8


def double(value: float | None) -> Column:
    """Return a double literal, or a null of type double for ``None``."""
    return lit(None).cast("double") if value is None else lit(float(value))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a string as an integer; return null if it is malformed or overflows ``data_type``."""
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double; return null if it is malformed or not finite."""
    return finite(when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double")))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def total(terms: Iterable[Column]) -> Column:
    """Sum columns row-wise; the result is null if any term is null."""
    return reduce(operator.add, terms)


def clip_lower(value: Column, floor: float = 0.0) -> Column:
    """Clip values to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    return when(value < floor, floor).otherwise(value)


def cyclical_encode(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so that the end of the cycle is adjacent to its start.

    Both are rounded to 12 decimals so that symmetric positions get equal values.
    """
    angle = pmod(value, period) * (2 * math.pi) / period
    sine, cosine = (rint(trig_fn(angle) * 1e12) / 1e12 + 0.0 for trig_fn in (sin, cos))
    return sine, cosine


def bin_right_closed(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index as the number of edges strictly below the value; nulls stay null."""
    return total((value > edge).cast("int") for edge in edges)


def bin_left_closed(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index as the number of edges at or below the value; nulls go to the last bin."""
    return coalesce(
        total((value >= edge).cast("int") for edge in edges), lit(len(edges))
    )


def range_scale(value: Column, low: float | None, high: float | None) -> Column:
    """Scale integers in the inclusive range ``low..high`` to [0, 1)."""
    return (value - double(low)) / (double(high) - double(low) + 1)


def standard_scale(value: Column, mean: float | None, std: float | None) -> Column:
    """Return the z-score for the given mean and standard deviation."""
    return (value - double(mean)) / (double(std) + STD_EPSILON)
