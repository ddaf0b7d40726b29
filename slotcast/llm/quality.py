"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition accumulates its own
normal equations, which are combined with a tree reduce and solved once. They are kept per fold, so the same sums
also give the out-of-fold scores used for isotonic calibration. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    greatest,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from slotcast.llm.arrays import from_matrix, to_matrix
from slotcast.llm.columns import named, unique_column_name, sanitize_text
from slotcast.llm.text_statistics import compute_text_statistics
from slotcast.llm.workers import map_slices
from slotcast.operators.lookup import Lookup, lookup_join
from slotcast.sources.storage import materialize, read_json, scratch_scope, write_json

QUALITY_THRESHOLD = 0.5

_N_FOLDS = 4
_CALIBRATION_BINS_PER_UNIT = 256

# Clip z-scores to this magnitude so that a single outlying statistic cannot dominate the kernel distance.
_MAX_Z_SCORE = 4.0
_MIN_STD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel over standardised statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, deviations: np.ndarray, n_frequencies: int, seed: int
    ) -> FourierFeatures:
        """Sample random frequencies, using the typical distance between two standardised rows as the bandwidth."""
        bandwidth = np.sqrt(2 * len(means))
        return cls(
            means,
            deviations,
            np.random.default_rng(seed).normal(
                0, 1 / bandwidth, (len(means), n_frequencies)
            ),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.means) / self.deviations, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and an isotonic curve that maps ridge scores (``knots``) to probabilities (``levels``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        max_labels: int = 1_000_000,
        n_frequencies: int = 128,
        ridge: float = 0.1,
        seed: int = 42,
    ) -> QualityModel:
        """Train on the text of documents labelled 0 or 1 in ``labels``. ``key`` is used only as the join key.

        Labelled keys are downsampled by hash to about ``max_labels`` if there are more. Null keys and labels other
        than 0 and 1 are ignored, multiple labels for a key are averaged, and documents are not deduplicated.
        With a single class, every text is scored as that class; with no labels, every text scores 0.5.
        """
        spark = documents.sparkSession
        with scratch_scope(spark):
            texts = documents.select(
                named(key).alias("key"), sanitize_text(text).alias("text")
            )
            labelled_df = lookup_join(
                texts, [_build_label_lookup(labels, key, label, max_labels)]
            ).filter("label IS NOT NULL")
            statistics = map_slices(
                spark, col("text"), _compute_statistics_batch, "array<double>"
            ).alias("statistics")
            # Keep duplicate texts in the same fold to prevent leakage between folds.
            fold = pmod(xxhash64("text"), _N_FOLDS).alias("fold")
            training_df = materialize(
                labelled_df.select(statistics, "label", fold).hint("rebalance")
            )

            prior, means, deviations = _compute_moments(training_df)
            features = FourierFeatures.draw(means, deviations, n_frequencies, seed)
            if prior is None:
                return cls(
                    features,
                    np.zeros(2 * n_frequencies),
                    np.zeros(1),
                    np.full(1, QUALITY_THRESHOLD),
                )
            fold_grams = _build_normal_equations(training_df, features, prior)
            total_gram = fold_grams.sum(axis=0)
            fold_weights = np.array(
                [_solve_ridge(total_gram - held_out, ridge) for held_out in fold_grams]
            )
            return cls(
                features,
                _solve_ridge(total_gram, ridge),
                *fit_isotonic_curve(
                    _bin_out_of_fold_scores(training_df, features, fold_weights)
                ),
            )

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that the label is 1, and ``predicted`` (1 if ``score >= 0.5``, else 0).

        The score depends only on the text, which is never truncated, so duplicate texts get the same score. Null
        text is scored as an empty string. Existing ``score`` and ``predicted`` columns are overwritten; all others
        pass through unchanged, including nulls. Empty input gives empty output.
        """
        scored_df = documents.withColumn(
            "score", self._score_column(documents.sparkSession, text)
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
        )

    def drop_rejected(
        self,
        documents: DataFrame,
        text: str = "text",
        threshold: float = QUALITY_THRESHOLD,
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        score_col = unique_column_name(documents, "score")
        scored_df = documents.withColumn(
            score_col, self._score_column(documents.sparkSession, text)
        )
        return scored_df.filter(col(score_col) >= threshold).drop(score_col)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        arrays = vars(self.features) | {
            "weights": self.weights,
            "knots": self.knots,
            "levels": self.levels,
        }
        write_json(
            spark, path, {name: values.tolist() for name, values in arrays.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Read a model written by ``save``."""
        arrays = {
            name: np.array(values) for name, values in read_json(spark, path).items()
        }
        return cls(
            FourierFeatures(
                arrays.pop("means"), arrays.pop("deviations"), arrays.pop("frequencies")
            ),
            **arrays,
        )

    def _score_column(self, spark: SparkSession, text: str) -> Column:
        return map_slices(spark, sanitize_text(text), self._score_texts, "double")

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        ridge_scores = self.features(compute_text_statistics(texts)) @ self.weights
        # Round for determinism: floating-point error in the matrix product depends on a row's position in the batch.
        return pa.array(
            np.interp(ridge_scores, self.knots, self.levels).clip(0, 1).round(9)
        )


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on score-sorted ``(score, label_sum, count)`` bins; return knots and levels."""
    blocks: list[tuple[float, float, float, int]] = []
    for score, label_sum, count in bins:
        min_score = score
        while blocks and blocks[-1][2] * count >= label_sum * blocks[-1][3]:
            min_score, _, prev_sum, prev_count = blocks.pop()
            label_sum, count = label_sum + prev_sum, count + prev_count
        blocks.append((min_score, score, label_sum, count))
    curve = {
        knot: label_sum / count
        for min_score, max_score, label_sum, count in blocks
        for knot in (min_score, max_score)
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _compute_statistics_batch(texts: pa.Array) -> pa.Array:
    return from_matrix(compute_text_statistics(texts))


def _build_label_lookup(
    labels: DataFrame, key: str, label: str, max_labels: int
) -> Lookup:
    labels_df = labels.select(
        named(key).alias("key"), named(label).try_cast("double").alias("label")
    )
    labels_df = labels_df.filter("key IS NOT NULL AND label IN (0, 1)")
    mean_labels_df = materialize(
        labels_df.groupBy("key").agg(avg("label").alias("label"))
    )
    hash_fraction = pmod(xxhash64("key"), 2**48) / 2**48
    return Lookup.of_stored(
        mean_labels_df.filter(hash_fraction * mean_labels_df.count() < max_labels),
        ["key"],
    )


def _compute_moments(
    training_df: DataFrame,
) -> tuple[float | None, np.ndarray, np.ndarray]:
    """Return the mean label (None for empty input) and each statistic's mean and standard deviation."""
    statistics = [
        col("statistics")[i]
        for i in range(compute_text_statistics(pa.array([""])).shape[1])
    ]
    prior, means, deviations = training_df.agg(
        avg("label"),
        array(*(zeroifnull(avg(statistic)) for statistic in statistics)),
        array(
            *(
                greatest(stddev_pop(statistic), lit(_MIN_STD))
                for statistic in statistics
            )
        ),
    ).first()
    return prior, np.array(means), np.array(deviations)


def _build_normal_equations(
    training_df: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Return each fold's Gram matrix of the features, with the centred label appended as the last column."""
    partial_sums = training_df.mapInArrow(
        partial(_accumulate_gram_matrices, features, prior), "sums binary"
    )
    size = 2 * features.frequencies.shape[1] + 1
    total = partial_sums.rdd.map(lambda row: np.frombuffer(row.sums)).treeReduce(
        np.add, depth=3
    )
    return total.reshape(_N_FOLDS, size, size)


def _accumulate_gram_matrices(
    features: FourierFeatures, prior: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = None
    for batch in batches:
        augmented_matrix = np.column_stack(
            [
                features(to_matrix(batch["statistics"])),
                batch["label"].to_numpy() - prior,
            ]
        )
        fold_matrices = [
            augmented_matrix[batch["fold"].to_numpy() == fold]
            for fold in range(_N_FOLDS)
        ]
        gram_matrices = np.array([matrix.T @ matrix for matrix in fold_matrices])
        sums = gram_matrices if sums is None else sums + gram_matrices
    if sums is not None:
        yield pa.record_batch({"sums": [sums.tobytes()]})


def _solve_ridge(gram_matrix: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        gram_matrix[:-1, :-1] + ridge * np.eye(len(gram_matrix) - 1),
        gram_matrix[:-1, -1],
    )


def _bin_out_of_fold_scores(
    training_df: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> list[tuple[float, float, int]]:
    """Aggregate the out-of-fold ridge scores, which range from about -1 to 1, into a bounded number of bins."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weighted_features = (
                features(to_matrix(batch["statistics"]))
                * fold_weights[batch["fold"].to_numpy()]
            )
            yield pa.record_batch(
                {
                    "score": weighted_features.sum(axis=1).clip(-2, 2),
                    "label": batch["label"],
                }
            )

    scored_df = training_df.mapInArrow(score_out_of_fold, "score double, label double")
    bins = scored_df.groupBy(floor(col("score") * _CALIBRATION_BINS_PER_UNIT))
    return sorted(
        row[1:]
        for row in bins.agg(avg("score"), F.sum("label"), F.count("*")).collect()
    )
