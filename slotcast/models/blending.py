"""Blend predictions from several models and select the blend weights.

When the weights sum to 1, the blend's error is the weighted sum of the model errors. Its sum of squared
errors is then ``w' G w``, where ``G`` is the Gram matrix of those errors. ``G`` is computed in one scan,
after which any number of weight vectors can be scored without rereading the data.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    row_number,
    when,
)

from slotcast.functions.numeric import finite, total
from slotcast.operators.metrics import desc_by_metric, label_moments, r2_from_moments

# Number of equal steps between 0 and 1 in the weight grid, keyed by number of models.
GRID_STEPS = {1: 1, 2: 20, 3: 20, 4: 10}

_CANDIDATES_SCHEMA = "array<struct<models: string, choice: string, preference: int, weights: array<double>>>"

# An SSE below this fraction of its terms' total magnitude is floating-point cancellation error and is treated as 0.
_CANCELLATION_TOLERANCE = 1e-15


@dataclass(frozen=True)
class Blend:
    """Per-model weights, the strategy that selected them, and their out-of-fold R2 (None without samples)."""

    weights: Mapping[str, float]
    choice: str
    r2: float | None

    @classmethod
    def average(cls, models: Sequence[str]) -> Blend:
        """Create an unscored blend with equal weights."""
        return cls(dict.fromkeys(models, 1 / len(models)), "average", None)

    @property
    def score(self) -> float | None:
        """R2 scaled by 100 and floored at 0."""
        return None if self.r2 is None else max(0.0, 100 * self.r2)

    def column(self) -> Column:
        """Return the weighted sum of the model columns; null if any column with a positive weight is null."""
        return total(
            col(name) * weight for name, weight in self.weights.items() if weight > 0
        )


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Filter a long-format prediction table to rows with a finite ``prediction``."""
    return predictions.filter(finite(col("prediction")).isNotNull())


def pivot_by_model(
    predictions: DataFrame, key: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per key and one column per model, deduplicating predictions.

    ``columns`` maps output column names to model names.
    """
    model_name = col("model_name")
    prediction = col("prediction")
    selected_df = filter_finite_predictions(predictions).filter(
        model_name.isin(*columns.values())
    )
    return selected_df.groupBy(key).agg(
        *(
            F.max(when(model_name == model, prediction)).alias(column)
            for column, model in columns.items()
        )
    )


def average_folds(predictions: DataFrame, key: str) -> DataFrame:
    """Average predictions over the available folds for each key and model, deduplicating within each fold."""
    per_fold = (
        filter_finite_predictions(predictions)
        .groupBy(key, "model_name", "fold")
        .agg(F.max("prediction").alias("prediction"))
    )
    return per_fold.groupBy(key, "model_name").agg(
        F.count("*").cast("int").alias("n_folds"), avg("prediction").alias("prediction")
    )


def product_columns(n_models: int) -> dict[str, tuple[int, int]]:
    """Map the product columns of ``compute_error_moments`` to their indices in the upper triangle of ``G``."""
    return {
        f"product_{i}_{j}": (i, j) for i in range(n_models) for j in range(i, n_models)
    }


def compute_error_moments(
    aligned_df: DataFrame, models: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate label moments and pairwise error products per key, over labelled rows predicted by every model."""
    errors = [col(name) - col("demand") for name in models]
    products = [
        F.sum(errors[i] * errors[j]).alias(name)
        for name, (i, j) in product_columns(len(models)).items()
    ]
    complete_df = aligned_df.dropna(subset=["demand", *models])
    return (
        complete_df.groupBy(*keys)
        .agg(*label_moments(col("demand")), *products)
        .filter(col("n") > 0)
    )


def build_weight_grid(n_models: int) -> list[tuple[float, ...]]:
    """Return all weight vectors on the grid in lexicographic order, enumerated using integer step counts."""
    if n_models not in GRID_STEPS:
        raise ValueError(
            f"A blend takes one to {max(GRID_STEPS)} models, not {n_models}."
        )
    n_steps = GRID_STEPS[n_models]
    prefixes = (
        counts
        for counts in product(range(n_steps + 1), repeat=n_models - 1)
        if sum(counts) <= n_steps
    )
    return [
        tuple(count / n_steps for count in (*counts, n_steps - sum(counts)))
        for counts in prefixes
    ]


def build_candidates(
    models: Sequence[str],
    available: Sequence[str] | None = None,
    choices: Sequence[str] = ("weighted", "average", "single"),
) -> list[dict]:
    """Build the candidate weight vectors for the ``available`` models, in tie-breaking order.

    Weights are ordered like ``models`` and are None for unavailable models.
    """
    available = available or models
    n_available = len(available)
    weights_by_choice = {
        "weighted": build_weight_grid(n_available) if n_available > 1 else [],
        "average": [[1 / n_available] * n_available] if n_available > 1 else [],
        "single": np.eye(n_available).tolist(),
    }
    label, candidates = "+".join(available), []
    for choice in choices:
        for subset_weights in weights_by_choice[choice]:
            weights = [
                subset_weights[available.index(name)] if name in available else None
                for name in models
            ]
            candidates.append(
                {
                    "models": label,
                    "choice": choice,
                    "preference": len(candidates),
                    "weights": weights,
                }
            )
    return candidates


def blend_squared_error(weights: Column, n_models: int) -> Column:
    """Return the blend's sum of squared errors as an expression over ``compute_error_moments`` output."""
    weight = [coalesce(weights[index], lit(0.0)) for index in range(n_models)]
    terms = [
        weight[i] * weight[j] * col(name) * (1 if i == j else 2)
        for name, (i, j) in product_columns(n_models).items()
    ]
    squared_error = total(terms)
    return when(
        squared_error > _CANCELLATION_TOLERANCE * total(map(F.abs, terms)),
        squared_error,
    ).otherwise(0.0)


def score_candidates(moments: DataFrame, candidates: Sequence[dict]) -> DataFrame:
    """Expand each row of ``compute_error_moments`` to one row per candidate, with its ``sse`` and ``r2``."""
    exploded_df = moments.select(
        "*", inline(from_json(lit(json.dumps(candidates)), _CANDIDATES_SCHEMA))
    )
    squared_error = blend_squared_error(col("weights"), len(candidates[0]["weights"]))
    return exploded_df.withColumn("sse", squared_error).withColumn(
        "r2", r2_from_moments(col("sse"))
    )


def is_best_candidate(*group_keys: str) -> Column:
    """Flag the scored candidate with the highest R2 in each group, breaking ties by ``preference``."""
    return (
        row_number().over(
            Window.partitionBy(*group_keys).orderBy(desc_by_metric("r2"), "preference")
        )
        == 1
    )


def choose_blend(aligned_df: DataFrame, models: Sequence[str]) -> Blend:
    """Select the best grid weights, unless the simple average or a single model is strictly better.

    Falls back to equal weights if there are no usable samples.
    """
    scored_df = score_candidates(
        compute_error_moments(aligned_df, models), build_candidates(models)
    )
    best = (
        scored_df.select("weights", "choice", "r2", "preference")
        .orderBy(desc_by_metric("r2"), "preference")
        .first()
    )
    if best is None:
        return Blend.average(models)
    return Blend(
        dict(zip(models, best["weights"], strict=True)), best["choice"], best["r2"]
    )


def model_subsets(models: Sequence[str]) -> list[tuple[str, ...]]:
    """Return all non-empty subsets of ``models``, preserving model order within each subset."""
    return [
        subset
        for size in range(1, len(models) + 1)
        for subset in combinations(models, size)
    ]


def select_best_per_subset(aligned_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the best candidate for each model subset, scored on the rows predicted by all ``models``."""
    candidates = [
        candidate
        for subset in model_subsets(models)
        for candidate in build_candidates(models, subset)
    ]
    scored_df = score_candidates(compute_error_moments(aligned_df, models), candidates)
    return scored_df.withColumn("is_chosen", is_best_candidate("models")).filter(
        "is_chosen"
    )


def choose_blend_per_subset(
    aligned_df: DataFrame, models: Sequence[str]
) -> dict[str, Blend]:
    """Select a blend for each model subset as in ``choose_blend``, keyed by the model names joined with ``+``."""
    blends = {
        "+".join(subset): Blend.average(subset) for subset in model_subsets(models)
    }
    for row in select_best_per_subset(aligned_df, models).collect() if models else ():
        weights = {
            name: weight
            for name, weight in zip(models, row["weights"], strict=True)
            if weight is not None
        }
        blends[row["models"]] = Blend(weights, row["choice"], row["r2"])
    return blends


def solve_optimal_weights(moments: Mapping[str, float], n_models: int) -> list[float]:
    """Find the non-negative weights summing to 1 that minimize SSE for one row of ``compute_error_moments``.

    The optimum assigns positive weight to some subset of the models and solves a linear system on that
    subset. With only a few models, enumerating all subsets is exact and avoids an iterative solver.
    """
    gram = np.zeros((n_models, n_models))
    for name, (i, j) in product_columns(n_models).items():
        gram[i, j] = gram[j, i] = moments[name]

    feasible = list(np.eye(n_models))
    for size in range(2, n_models + 1):
        for subset in map(list, combinations(range(n_models), size)):
            sub_gram = gram[np.ix_(subset, subset)]
            system = np.block(
                [
                    [sub_gram / (sub_gram.trace() or 1), np.ones((size, 1))],
                    [np.ones(size), 0],
                ]
            )
            weights = np.zeros(n_models)
            weights[subset] = np.linalg.lstsq(system, np.eye(size + 1)[-1], rcond=None)[
                0
            ][:size].clip(min=0)
            feasible.append(weights / weights.sum())
    return min(feasible, key=lambda weights: weights @ gram @ weights).tolist()
