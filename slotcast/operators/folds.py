"""Deterministic cross-validation folds, assigned by hashing the row ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    conv,
    explode,
    lit,
    md5,
    substring,
)

N_FOLDS = 5
SEED = 42


def hash_to_fold(row_id: Column, n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Return the first eight hex digits of the MD5 of ``<seed>:<row_id>``, modulo ``n_folds``.

    The assignment is stable under reordering, repartitioning and adding rows. Folds are only roughly
    equal in size.
    """
    digest = md5(concat(lit(f"{seed}:"), row_id.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds).cast("int")


def with_fold(df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add a ``fold`` column derived from ``row_id``."""
    return df.withColumn("fold", hash_to_fold(col("row_id"), n_folds, seed))


def replicate_to_other_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Replicate each row to every fold except its own, so that each fold holds its training set."""
    return df.withColumn(
        "fold", explode(array_remove(lit(list(range(n_folds))), col("fold")))
    )
