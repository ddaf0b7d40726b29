"""Keys, flags and ordinal encodings for categorical columns. String comparisons are always exact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    lit,
    substring,
    when,
)

from slotcast.functions.numeric import flag

# String format of keys: the separator within a crossed key and the placeholder for a null component.
KEY_SEPARATOR = "_"
MISSING_KEY = "nan"


def key_text(value: Column) -> Column:
    """Cast a key to string, replacing null with ``MISSING_KEY``."""
    return coalesce(value.cast("string"), lit(MISSING_KEY))


def cross_key(*values: Column) -> Column:
    """Concatenate the values into a composite string key, such as ``7_Sunny``."""
    return concat_ws(KEY_SEPARATOR, *map(key_text, values))


def geohash_prefix(geohash: Column, length: int) -> Column:
    """Truncate a geohash to ``length`` characters to get its enclosing cell. Shorter geohashes are unchanged."""
    return substring(geohash, 1, length)


def equality_flag(value: Column, expected: object) -> Column:
    """Return 1 if the value equals ``expected``, otherwise 0 (including for null)."""
    return flag(value == expected)


def membership_flag(value: Column, members: Sequence[object]) -> Column:
    """Return 1 if the value is in ``members``, otherwise 0 (including for null)."""
    return flag(value.isin(*members))


def ordinal_map(value: Column, ranks: Mapping[str, int], default: int) -> Column:
    """Map the value to its rank, using ``default`` for unknown values and nulls."""
    return coalesce(
        *(when(value == category, rank) for category, rank in ranks.items()),
        lit(default),
    )


def one_hot(code: Column, size: int) -> Column:
    """One-hot encode ``code`` as an array of length ``size``. A null code yields all zeros."""
    zero, index = lit(0), code.cast("int")
    encoded = concat(
        array_repeat(zero, index), array(lit(1)), array_repeat(zero, size - 1 - index)
    )
    return coalesce(encoded, array_repeat(zero, size))
