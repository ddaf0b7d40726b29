"""R2 and the 0-100 score, computed from moments that can be pooled without rescanning the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from slotcast.functions.numeric import clip_lower, total

# Summary statistics of a set of labels; ``spread`` is the sum of squared deviations from the mean.
MOMENTS = ("n", "mean", "spread", "low", "high")

# Scores equal to this many decimals are tied; further digits are floating-point noise from the summation order.
COMPARISON_DECIMALS = 12

# Relative tolerance for an exact prediction of a constant label, allowing for rounding error from averaging.
_EXACT_TOLERANCE = 1e-12


def label_moments(label: Column) -> list[Column]:
    """Return aggregate expressions for the ``MOMENTS`` of a label, ignoring nulls."""
    aggregates = (
        count(label),
        avg(label),
        var_pop(label) * count(label),
        F.min(label),
        F.max(label),
    )
    return [
        aggregate.alias(name)
        for name, aggregate in zip(MOMENTS, aggregates, strict=True)
    ]


def pool_moments(
    moments_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Pool the few rows of partial ``MOMENTS`` per key. A row with negated ``n`` and ``spread`` is subtracted.

    Deviations are measured from the pooled mean to avoid the precision loss of raw sums of squares.
    """
    n = col("n")
    mean = col("mean")
    window = Window.partitionBy(*keys)
    with_mean_df = moments_df.withColumn(
        "_mean", try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
    )
    return with_mean_df.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        F.max("_mean").alias("mean"),
        F.sum(constant_prediction_sse(col("_mean"))).alias("spread"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        *aggregates,
    )


def leave_one_out_moments(moments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's ``MOMENTS`` and ``sse`` with those pooled over the other rows in its small, ordered window."""
    frames = window.rowsBetween(Window.unboundedPreceding, -1), window.rowsBetween(
        1, Window.unboundedFollowing
    )

    def sum_other_rows(value: Column) -> Column:
        return total(coalesce(F.sum(value).over(frame), lit(0)) for frame in frames)

    # Shift the means by the first one in the window to avoid precision loss when squaring.
    with_origin_df = moments_df.withColumn("_origin", first("mean").over(window))
    n = sum_other_rows(col("n"))
    origin = col("_origin")
    offset = try_divide(sum_other_rows(col("n") * (col("mean") - origin)), n)
    return with_origin_df.withColumns(
        {
            "n": n,
            "mean": origin + offset,
            "spread": sum_other_rows(constant_prediction_sse(origin)) - n * offset**2,
            "low": least(*(F.min("low").over(frame) for frame in frames)),
            "high": greatest(*(F.max("high").over(frame) for frame in frames)),
            "sse": sum_other_rows(col("sse")),
        }
    ).drop("_origin")


def constant_prediction_sse(prediction: Column) -> Column:
    """Compute the sum of squared errors of a constant prediction from a row of ``MOMENTS``."""
    return col("spread") + col("n") * (col("mean") - prediction) ** 2


def r2_from_moments(sse: Column) -> Column:
    """Compute R2 (1 - SSE/SST) from a row of ``MOMENTS``. Constant labels score 1 if predicted exactly, else 0."""
    is_exact = sse <= col("n") * (col("high") * _EXACT_TOLERANCE) ** 2
    is_constant = col("low") == col("high")
    return when(is_constant, is_exact.cast("double")).otherwise(
        1 - try_divide(sse, col("spread"))
    )


def score(r2: Column) -> Column:
    """Return 100 times R2, clipped below at 0."""
    return clip_lower(100 * r2)


def desc_by_metric(metric: str) -> Column:
    """Return a descending sort order on the rounded metric, leaving ties to the next sort key."""
    return F.round(metric, COMPARISON_DECIMALS).desc()


def compute_r2_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute the ``MOMENTS`` of ``demand`` and the ``sse`` and ``r2`` of ``prediction`` for each key."""
    sse = F.sum((col("prediction") - col("demand")) ** 2).alias("sse")
    stats = df.groupBy(*keys).agg(*label_moments(col("demand")), sse, *aggregates)
    return stats.withColumn("r2", r2_from_moments(col("sse")))


def compute_fold_scores(predictions: DataFrame) -> DataFrame:
    """Apply ``compute_r2_by_key`` per model and fold to rows of ``model_name``, ``fold``, ``demand`` and ``prediction``."""
    return compute_r2_by_key(predictions, ["model_name", "fold"])


def build_fold_report(fold_scores: DataFrame) -> DataFrame:
    """Select the model, fold, sample count and R2 from the output of ``compute_fold_scores``."""
    return fold_scores.select("model_name", "fold", col("n").alias("n_samples"), "r2")


def summarize_cv_scores(fold_scores: DataFrame) -> DataFrame:
    """Summarize each model's fold scores: mean and population standard deviation of R2, and pooled out-of-fold R2."""
    aggregates = (
        F.sum("sse").alias("sse"),
        avg("r2").alias("mean_r2"),
        stddev_pop("r2").alias("std_r2"),
    )
    pooled = pool_moments(fold_scores, ["model_name"], *aggregates).withColumn(
        "oof_r2", r2_from_moments(col("sse"))
    )
    summary = pooled.select(
        "model_name", col("n").alias("n_samples"), "mean_r2", "std_r2", "oof_r2"
    )
    return summary.withColumn("score", score(col("oof_r2")))
