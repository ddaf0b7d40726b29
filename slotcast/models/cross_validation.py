"""K-fold cross-validation for tree learners: fit one model per held-out fold and generate predictions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from slotcast.features import recipe
from slotcast.features.tables import pack_features, store_packed
from slotcast.models.forests import features_as_array
from slotcast.models.learners import (
    Forest,
    Learner,
    boost_together,
    uses_binned_boosting,
)
from slotcast.models.trees import TreeModel, add_predictions
from slotcast.operators.folds import N_FOLDS, hash_to_fold, replicate_to_other_folds
from slotcast.operators.projection import prevent_projection_fusion
from slotcast.operators.skew import repartition_with_salt, find_hot_keys, is_in_sql
from slotcast.operators.target import TargetStatistics
from slotcast.session import concurrently, release_shuffle_files
from slotcast.sources.storage import (
    ChunkedTable,
    IterativeScratchTable,
    materialize,
    read_json,
    shared_folder,
    task_per_file,
    write_json,
)

MAX_PARTITION_ROWS = 1_000_000

PARALLEL_FITS_SETTING = "spark.slotcast.parallelFits"
DEFAULT_PARALLEL_FITS = 10

FIT_BYTES_SETTING = "spark.slotcast.fitBytesPerCore"
DEFAULT_FIT_BYTES = 512 * 2**20

# Each running fit caches its own copy of the data: a bin per feature, plus a label, weight and error per row.
_FIT_BYTES_PER_VALUE = 4
_FIT_BYTES_PER_ROW = 200

_ROW_COLUMNS = ("is_train", "row_id", "fold", "demand")

# Feature tables use these encoded columns in place of the string keys of the target encodings.
_KEY_CODES = {
    "geohash": "geohash_encoded",
    "road_type": "road_type_encoded",
    "weather": "weather_encoded",
}


def build_model_input(
    table: DataFrame, features: Sequence[str], keep: Sequence[str], stored: bool = False
) -> DataFrame:
    """Select the ``keep`` columns and a finite ``features`` vector. Set ``stored`` to materialize them for reuse.

    Single precision is sufficient for tree splits and masks the rounding noise of distributed sums,
    which would otherwise make seeded fits nondeterministic.
    """
    return with_feature_vector(
        (store_packed if stored else pack_features)(table, features, keep, "float")
    )


def build_training_data(
    table: DataFrame, features: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Materialize model input from a feature table with an ``is_train`` flag. ``fold`` is null for test rows."""
    return with_feature_vector(build_training_arrays(table, features, n_folds))


def build_training_arrays(
    table: DataFrame | ChunkedTable,
    features: Sequence[str],
    n_folds: int = N_FOLDS,
    store: Callable[[DataFrame | ChunkedTable], DataFrame] = materialize,
) -> DataFrame:
    """Like ``build_training_data``, but with ``features`` as an array, which is cheaper to bin or cache."""
    return store_packed(
        table.transform(_with_folds, n_folds), features, _ROW_COLUMNS, "float", store
    )


@contextmanager
def cached_for_fitting(
    rows: DataFrame, learner: Learner, as_vectors: bool = True
) -> Iterator[DataFrame]:
    """Cache model input during fitting, partitioned and sorted by ``row_id`` so that seeded fits are reproducible.

    The input is yielded unchanged if the learner does its own binning. If ``as_vectors`` is false, the cached
    ``features`` column is left as an array.
    """
    spark = rows.sparkSession
    # MLlib truncates its lineage every few trees, but only if the SparkContext has a checkpoint directory.
    shared_folder(spark)
    n_rows = rows.count()
    if uses_binned_boosting(learner, n_rows):
        yield rows
        return
    max_useful_partitions = math.ceil(n_rows / learner.MIN_PARTITION_ROWS)
    parallelism = min(spark.sparkContext.defaultParallelism, max_useful_partitions)
    n_partitions = max(parallelism, math.ceil(n_rows / MAX_PARTITION_ROWS), 2)

    # Raw files may contain heavily duplicated ids; salt them to avoid partition skew.
    (hot_ids,) = find_hot_keys(
        rows.select("row_id"), n_rows, ["row_id"], share=1 / (4 * n_partitions)
    )
    salted = rows.withColumn(
        "_salt", expr(f"if({is_in_sql('row_id', hot_ids)}, spark_partition_id(), 0)")
    )
    # Model input is single precision, so an array holds it losslessly in half the space of a vector.
    has_features = "features" in rows.columns
    if has_features:
        salted = salted.withColumn("features", features_as_array(rows))
    cached = (
        salted.repartition(n_partitions, "row_id", "_salt")
        .drop("_salt")
        .sortWithinPartitions("row_id")
        .persist()
    )
    try:
        cached.count()
        yield with_feature_vector(cached) if has_features and as_vectors else cached
    finally:
        cached.unpersist()


@dataclass(frozen=True)
class FoldModels:
    """The fitted models of each learner, indexed by held-out fold."""

    models: Mapping[str, Sequence[TreeModel]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        learners: Mapping[str, Learner],
        splits: Sequence[tuple[Column, Column | None]],
    ) -> FoldModels:
        """Fit every learner on every split concurrently. Each split is a (training, validation) pair of filters."""
        n_rows = rows.count()
        binned = {
            name: learner
            for name, learner in learners.items()
            if uses_binned_boosting(learner, n_rows)
        }
        others = {
            name: learner for name, learner in learners.items() if name not in binned
        }
        if not binned:
            return cls(cls._fit_each(rows, others, splits))
        if not others:
            return cls(boost_together(rows, binned, splits))
        # Boosting blocks on an aggregation after every scan; the other learners use the idle cores in the meantime.
        fits = [
            partial(boost_together, rows, binned, splits),
            partial(cls._fit_each, rows, others, splits),
        ]
        boosted_models, other_models = run_parallel_fits(
            rows.sparkSession, fits, measure_fit_bytes(rows)
        )
        return cls({name: (boosted_models | other_models)[name] for name in learners})

    @staticmethod
    def _fit_each(
        rows: DataFrame,
        learners: Mapping[str, Learner],
        splits: Sequence[tuple[Column, Column | None]],
    ) -> dict[str, list[TreeModel]]:
        most_parallel_learner = min(
            learners.values(), key=lambda learner: learner.MIN_PARTITION_ROWS
        )
        only_forests = all(isinstance(learner, Forest) for learner in learners.values())
        with cached_for_fitting(
            rows, most_parallel_learner, as_vectors=not only_forests
        ) as cached:

            def fit_model(name: str, fold: int) -> TreeModel:
                train, validation = splits[fold]
                return learners[name].fit(
                    cached.filter(train),
                    None if validation is None else cached.filter(validation),
                )

            return _run_per_learner_and_fold(
                rows.sparkSession,
                learners,
                len(splits),
                fit_model,
                measure_fit_bytes(cached),
            )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace ``features`` with one prediction column per learner, without a shuffle.

        Rows with a ``fold`` get the out-of-fold prediction; all other rows get the mean over the fold models.
        """
        keep = [column for column in rows.columns if column != "features"]
        row_fold = col("fold") if "fold" in keep else lit(None)

        def get_fold_weight(fold: int, n_folds: int) -> Column:
            return coalesce((row_fold == fold).cast("double"), lit(1 / n_folds))

        weighted_models = {
            name: [
                (model, get_fold_weight(fold, len(models)))
                for fold, model in enumerate(models)
            ]
            for name, models in self.models.items()
        }
        return add_predictions(rows, weighted_models).select(*keep, *self.models)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save all models in MLlib's native format."""
        n_folds = len(next(iter(self.models.values())))

        def save_model(name: str, fold: int) -> None:
            self.models[name][fold].save(spark, f"{folder}/{name}/fold_{fold}")

        _run_per_learner_and_fold(spark, self.models, n_folds, save_model)
        write_json(
            spark,
            f"{folder}/layout.json",
            {"learners": list(self.models), "n_folds": n_folds},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FoldModels:
        """Load models written by ``save``."""
        metadata = read_json(spark, f"{folder}/layout.json")

        def load_model(name: str, fold: int) -> TreeModel:
            return TreeModel.load(spark, f"{folder}/{name}/fold_{fold}")

        return cls(
            _run_per_learner_and_fold(
                spark, metadata["learners"], metadata["n_folds"], load_model
            )
        )


def fit_fold_models(
    rows: DataFrame, learners: Mapping[str, Learner], n_folds: int = N_FOLDS
) -> FoldModels:
    """Fit on the labelled rows from ``build_training_data``, using each held-out fold for early stopping."""
    labelled_df = rows.filter(col("is_train") == 1)
    nonempty_folds = _get_nonempty_folds(labelled_df)
    fold = col("fold")
    splits = [
        (fold != idx, fold == idx if idx in nonempty_folds else None)
        for idx in range(n_folds)
    ]
    return FoldModels.fit(labelled_df, learners, splits)


def cross_validate(
    table: DataFrame | ChunkedTable,
    features: Sequence[str],
    learners: Mapping[str, Learner],
    n_folds: int = N_FOLDS,
) -> tuple[FoldModels, DataFrame]:
    """Cross-validate on a feature table with an ``is_train`` flag; return the models and materialized predictions.

    Predictions have ``is_train``, ``row_id``, ``fold``, ``demand`` and one column per learner: out-of-fold
    for labelled rows, the mean over the fold models for test rows. Unlabelled training rows are dropped.
    """
    scratch = IterativeScratchTable()
    rows = build_training_arrays(table, features, n_folds, scratch.store)
    try:
        models = fit_fold_models(rows, learners, n_folds)
        return models, materialize(models.predict(with_feature_vector(rows)))
    finally:
        scratch.drop(rows.sparkSession)


def cross_validate_leak_free(
    table: DataFrame,
    features: Sequence[str],
    learners: Mapping[str, Learner],
    n_folds: int = N_FOLDS,
) -> tuple[FoldModels, DataFrame]:
    """Like ``cross_validate``, but without leaking held-out labels through features or early stopping.

    Each fold gets its own dataset, with all target encodings refitted on the other folds.
    That dataset is materialized only while the fold's models are fitted and generate predictions.
    """
    groupings = {
        encoding.grouping: [
            _KEY_CODES.get(key, key) for key in recipe.GROUPINGS[encoding.grouping]
        ]
        for encoding in recipe.TARGET_FEATURES.values()
    }
    keys = sorted({key for grouping in groupings.values() for key in grouping})
    # Pack the label-independent features into one struct column to carry them through the joins.
    passthrough = struct(
        *(name for name in features if name not in {*keys, *recipe.TARGET_FEATURES})
    )
    rows = prevent_projection_fusion(
        _with_folds(table, n_folds).select(
            passthrough.alias("unchanged"), *keys, *_ROW_COLUMNS
        )
    )
    rows = materialize(rows.withColumn("position", monotonically_increasing_id()))
    labelled_df = rows.filter(col("is_train") == 1)
    _get_nonempty_folds(labelled_df)

    labels = materialize(
        repartition_with_salt(
            labelled_df.select(*keys, "fold", "demand"), _KEY_CODES["geohash"]
        )
    )
    with task_per_file(labels):
        replicated_df = replicate_to_other_folds(labels, n_folds)
        statistics = TargetStatistics.fit_for(
            replicated_df, groupings, recipe.TARGET_FEATURES, within=["fold"]
        )
    spark, fold = table.sparkSession, col("fold")

    def run_fold(fold_idx: int) -> tuple[FoldModels, DataFrame]:
        encoded_df = (
            statistics.at("fold", fold_idx)
            .encode(rows, recipe.TARGET_FEATURES)
            .select("*", "unchanged.*")
        )
        scratch = IterativeScratchTable()
        try:
            input_df = with_feature_vector(
                store_packed(
                    encoded_df,
                    features,
                    [*_ROW_COLUMNS, "position"],
                    "float",
                    scratch.store,
                )
            )
            fitted = FoldModels.fit(
                input_df.filter(fold != fold_idx), learners, [(lit(True), None)]
            )
            scoring_df = input_df.filter(
                fold.isNull() | (fold == fold_idx)
            ).withColumnRenamed("fold", "own_fold")
            return fitted, materialize(fitted.predict(scoring_df))
        finally:
            scratch.drop(spark)

    bytes_per_fold = len(learners) * estimate_fit_bytes(
        labels.count(), len(features), own_input=True
    )
    results = run_parallel_fits(
        spark,
        [partial(run_fold, idx) for idx in range(n_folds)],
        bytes_per_fold,
        len(learners),
    )
    models = FoldModels(
        {name: [fitted.models[name][0] for fitted, _ in results] for name in learners}
    )
    predictions_df = reduce(
        DataFrame.unionByName, (predictions for _, predictions in results)
    )
    per_row = predictions_df.groupBy(
        "position", "is_train", "row_id", col("own_fold").alias("fold"), "demand"
    )
    return models, materialize(
        per_row.agg(*(avg(name).alias(name) for name in learners)).drop("position")
    )


def estimate_fit_bytes(n_rows: int, n_features: int, own_input: bool = False) -> int:
    """Estimate the bytes cached by one running fit. Set ``own_input`` if its model input is not shared."""
    return n_rows * (
        _FIT_BYTES_PER_ROW + n_features * _FIT_BYTES_PER_VALUE * (2 if own_input else 1)
    )


def measure_fit_bytes(rows: DataFrame) -> int:
    """Apply ``estimate_fit_bytes`` to the dimensions of materialized or cached model input."""
    first_row = rows.select("features").first()
    return (
        estimate_fit_bytes(rows.count(), len(first_row["features"])) if first_row else 0
    )


def run_parallel_fits(
    spark: SparkSession,
    fits: Sequence[Callable],
    bytes_each: int = 0,
    models_each: int = 1,
) -> list:
    """Run fits concurrently within the cache budget and concurrency limit, and return their results in order.

    Each fit caches ``bytes_each`` bytes and trains ``models_each`` models at once.
    """
    budget_bytes = spark.sparkContext.defaultParallelism * int(
        spark.conf.get(FIT_BYTES_SETTING, str(DEFAULT_FIT_BYTES))
    )
    max_workers = max(
        1,
        int(spark.conf.get(PARALLEL_FITS_SETTING, str(DEFAULT_PARALLEL_FITS)))
        // models_each,
    )
    if len(fits) * bytes_each <= budget_bytes:
        return concurrently(spark, fits, max_workers)

    def clean_up_and_fit(fit: Callable) -> object:
        release_shuffle_files(spark)
        return fit()

    max_workers = max(1, min(max_workers, budget_bytes // bytes_each))
    return concurrently(
        spark, [partial(clean_up_and_fit, fit) for fit in fits], max_workers
    )


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Convert ``features`` from an array to an MLlib vector; a no-op if it is already a vector."""
    if not isinstance(df.schema["features"].dataType, ArrayType):
        return df
    return df.withColumn("features", array_to_vector(col("features")))


def _with_folds(table: DataFrame, n_folds: int) -> DataFrame:
    is_train = col("is_train") == 1
    valid_df = table.filter(~is_train | col("demand").isNotNull())
    return valid_df.withColumn(
        "fold", when(is_train, hash_to_fold(col("row_id"), n_folds))
    )


def _get_nonempty_folds(labelled_df: DataFrame) -> set[int]:
    """Return the folds with labelled rows. Raise if fewer than two, as a model would have no training data."""
    folds = {row["fold"] for row in labelled_df.select("fold").distinct().collect()}
    if len(folds) < 2:
        raise ValueError(
            "Cross-validation needs rows with a finite demand in at least two folds."
        )
    return folds


def _run_per_learner_and_fold(
    spark: SparkSession,
    names: Sequence[str],
    n_folds: int,
    work: Callable,
    bytes_each: int = 0,
) -> dict[str, list]:
    """Run ``work(name, fold)`` for all names and folds, and group the results by name."""
    tasks = [partial(work, name, fold) for name in names for fold in range(n_folds)]
    results = iter(run_parallel_fits(spark, tasks, bytes_each))
    return {name: [next(results) for _ in range(n_folds)] for name in names}
