"""Pearson correlations between columns. A correlation is null if either column is constant."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    get,
    lit,
    regr_count,
    signum,
    stack,
    stddev_pop,
    try_divide,
    when,
)

from slotcast.sources.tables import create_small_df


def pearson_corr(col_a: Column, col_b: Column) -> Column:
    """Return an aggregate for the correlation over rows where both are non-null. Unlike ``corr``, it never raises."""
    x = when(col_b.isNotNull(), col_a)
    y = when(col_a.isNotNull(), col_b)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    corr = when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
    return when(F.abs(corr) > 1, signum(corr)).otherwise(corr)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate a few nullable columns in a single scan, using the rows where both columns of a pair are non-null."""
    pairs = list(combinations(columns, 2))
    stack_args = [
        arg for i, pair in enumerate(pairs) for arg in (lit(i), *map(col, pair))
    ]
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    # Grouping by column pair keeps the aggregate narrow enough for code generation.
    stacked_df = numeric_df.select(
        stack(lit(len(pairs)), *stack_args).alias("pair", "x", "y")
    )
    all_pairs_df = df.sparkSession.range(len(pairs), numPartitions=1).select(
        col("id").cast("int").alias("pair")
    )
    name_a, name_b = (
        get(lit(list(names)), "pair") for names in zip(*pairs, strict=True)
    )
    return (
        stacked_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            regr_count("x", "y").alias("n_rows"),
            pearson_corr(col("x"), col("y")).alias("correlation"),
        )
        .select(
            name_a.alias("column_a"), name_b.alias("column_b"), "n_rows", "correlation"
        )
    )


def correlation_matrix(
    df: DataFrame, array_column: str, names: Sequence[str]
) -> DataFrame:
    """Correlate every pair of ``names``, for many non-null columns given as one array of finite values per row.

    Executors sum outer products and merge them by tree aggregation. ``df`` is scanned several times.
    """
    vectors_df = df.select(array_to_vector(col(array_column)).alias("raw"))
    matrix, has_variance = None, [False] * len(names)
    if vectors_df.limit(2).count() == 2:
        # MLlib treats a tiny variance as zero. Scaling to [0, 1] avoids that without changing the correlations.
        scaler = MinMaxScaler(inputCol="raw", outputCol="scaled").fit(vectors_df)
        has_variance = scaler.originalMin.toArray() < scaler.originalMax.toArray()
        matrix = (
            Correlation.corr(scaler.transform(vectors_df), "scaled")
            .first()[0]
            .toArray()
            .clip(-1, 1)
        )
    pairs = [
        (
            names[i],
            names[j],
            float(matrix[i, j]) if has_variance[i] and has_variance[j] else None,
        )
        for i, j in combinations(range(len(names)), 2)
    ]
    return create_small_df(
        df.sparkSession, pairs, "column_a string, column_b string, correlation double"
    )
