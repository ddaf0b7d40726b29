"""Tests for binned gradient boosting, used when the training set exceeds the MLlib row limit."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col
from slotcast.models import boosted, cross_validation, learners
from slotcast.models.cross_validation import (
    FoldModels,
    fit_fold_models,
    build_training_data,
)
from slotcast.models.learners import Boosting, Forest
from tests.helpers import get_sample_dir

FEATURES = ["x", "y", "z", "constant"]
SHALLOW_LEARNER = Boosting(rate=0.3, max_depth=3, min_leaf_rows=150, trees=3)


@pytest.fixture(scope="module")
def table(spark):
    """Return features with fewer distinct values than bins, so bin edges do not depend on sampling."""
    feature_exprs = (
        "id % 30 AS x",
        "pmod(hash(id), 7) AS y",
        "pmod(hash(id, 1), 2) AS z",
        "1 AS constant",
    )
    df = spark.range(3000, numPartitions=2).selectExpr(
        "1 AS is_train", "id AS row_id", *feature_exprs
    )
    return df.selectExpr(
        "*", "sin(x / 5) + y * z / 5 + pmod(hash(row_id, 2), 1000) / 500 AS demand"
    )


@pytest.fixture(scope="module")
def rows(table):
    return build_training_data(table, FEATURES, n_folds=2)


def force_binned_boosting(monkeypatch):
    """Use binned boosting for any input size, and fail the test if MLlib's GBTRegressor is fitted."""
    monkeypatch.setattr(learners, "MAX_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("the rows were copied for one fit")
    )


def collect_predictions(fold_models, df):
    predictions = fold_models.predict(df).toArrow().sort_by("row_id")
    return np.array([predictions[name].to_numpy() for name in fold_models.models])


def test_fold_models_share_binned_data_and_match_mllib(spark, rows, monkeypatch):
    expected = fit_fold_models(rows, {"boost": SHALLOW_LEARNER}, n_folds=2)
    n_cached = spark._jsc.getPersistentRDDs().size()
    force_binned_boosting(monkeypatch)
    monkeypatch.setattr(
        cross_validation,
        "cached_for_fitting",
        lambda *_: pytest.fail("the rows were cached"),
    )
    actual = fit_fold_models(rows, {"boost": SHALLOW_LEARNER}, n_folds=2)
    assert collect_predictions(actual, rows) == pytest.approx(
        collect_predictions(expected, rows), abs=1e-12
    )
    gains = [
        models.models["boost"][0].blocks[0].model().trees[0].featureImportances
        for models in (actual, expected)
    ]
    assert gains[0].toArray() == pytest.approx(gains[1].toArray())
    assert spark._jsc.getPersistentRDDs().size() <= n_cached


def test_subsampling_respects_row_share_and_is_independent_of_partitioning_storage_and_aggregation(
    rows, monkeypatch
):
    force_binned_boosting(monkeypatch)
    subsampled_learners = {
        "boost": replace(SHALLOW_LEARNER, max_depth=2, row_share=0.8, feature_share=0.5)
    }
    models = fit_fold_models(rows, subsampled_learners, n_folds=2)
    path = models.models["boost"][0].blocks[0].stored(rows.sparkSession).source
    roots_df = (
        rows.sparkSession.read.parquet(f"{path}/data")
        .filter("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    sample_sizes = {size for (size,) in roots_df.collect()}
    assert list(sample_sizes) == pytest.approx(
        [0.8 * rows.filter(col("fold") != 0).count()] * 3, rel=0.05
    )

    monkeypatch.setattr(boosted, "ROUNDS_PER_STORE", 1)
    monkeypatch.setattr(boosted, "MAX_COLLECTED_BYTES", 0)
    refitted = fit_fold_models(rows.repartition(5), subsampled_learners, n_folds=2)
    assert collect_predictions(refitted, rows) == pytest.approx(
        collect_predictions(models, rows), abs=1e-12
    )


@pytest.fixture(scope="module")
def fold_models(table):
    with pytest.MonkeyPatch.context() as monkeypatch:
        force_binned_boosting(monkeypatch)
        arrays_df = cross_validation.build_training_arrays(table, FEATURES, n_folds=2)
        return fit_fold_models(
            arrays_df, {"boost": replace(SHALLOW_LEARNER, trees=2)}, n_folds=2
        )


def test_binned_model_predictions_are_unchanged_after_save_and_load(
    spark, rows, fold_models, tmp_path
):
    fold_models.save(spark, str(tmp_path))
    assert (
        collect_predictions(FoldModels.load(spark, str(tmp_path)), rows)
        == collect_predictions(fold_models, rows)
    ).all()


def test_binned_model_streaming_predictions_match_batch(
    spark, rows, fold_models, tmp_path
):
    rows.write.parquet(f"{tmp_path}/arriving")
    scored_df = fold_models.predict(
        spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/arriving")
    )
    writer = scored_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    ).trigger(availableNow=True)
    assert writer.start(f"{tmp_path}/scored").awaitTermination(300)
    actual = spark.read.parquet(f"{tmp_path}/scored").toArrow().sort_by("row_id")
    assert (
        actual["boost"].to_pylist()
        == collect_predictions(fold_models, rows)[0].tolist()
    )


def test_single_binned_fit_skips_input_caching_and_matches_mllib(rows, monkeypatch):
    def predict(model):
        return (
            model.transform(rows)
            .select("row_id", "prediction")
            .toArrow()
            .sort_by("row_id")[1]
            .to_numpy()
        )

    expected = predict(SHALLOW_LEARNER.fit(rows))
    force_binned_boosting(monkeypatch)
    with cross_validation.cached_for_fitting(rows, SHALLOW_LEARNER) as train_df:
        assert train_df is rows and predict(
            SHALLOW_LEARNER.fit(train_df)
        ) == pytest.approx(expected, abs=1e-12)


def test_binned_model_feature_importance_counts_every_split(spark, fold_models):
    model = fold_models.models["boost"][-1]
    importances = {
        row.feature: row.importance
        for row in model.top_features(spark, FEATURES).collect()
    }
    assert (
        importances["x"] > importances["constant"] == 0
        and sum(importances.values()) == (model.blocks[0].n_nodes - 2) / 2
    )


def test_error_curves_and_early_stopping_match_mllib(rows, monkeypatch):
    learner = Boosting(rate=0.3, max_depth=1, patience=2, trees=20)
    # Invert the validation labels so that later boosting rounds increase the validation error.
    splits = rows.filter("fold = 0"), rows.filter("fold = 1").withColumn(
        "demand", 3 - col("demand")
    )
    expected_model, *expected_errors = learner.fit_with_errors(*splits)
    force_binned_boosting(monkeypatch)
    model, *errors = learner.fit_with_errors(*splits)
    assert np.array(errors) == pytest.approx(np.array(expected_errors), abs=1e-12)
    assert (
        model.getNumTrees
        == expected_model.getNumTrees
        == len(errors[1]) - learner.patience
    )


def test_boosted_learners_share_histogram_scans(rows, monkeypatch):
    learners_by_name = {
        "deep": replace(SHALLOW_LEARNER, max_depth=2, trees=2),
        "forest": Forest(max_depth=2, min_leaf_rows=2, trees=1),
        "stump": replace(SHALLOW_LEARNER, max_depth=1, trees=1),
    }
    expected = collect_predictions(
        fit_fold_models(rows, learners_by_name, n_folds=2), rows
    )
    force_binned_boosting(monkeypatch)
    trees_per_scan = []
    original_histograms = boosted._histograms
    monkeypatch.setattr(
        boosted,
        "_histograms",
        lambda *args: trees_per_scan.append(len(args[1])) or original_histograms(*args),
    )
    assert collect_predictions(
        fit_fold_models(rows, learners_by_name, n_folds=2), rows
    ) == pytest.approx(expected, abs=1e-12)
    assert trees_per_scan == [4, 2, 2, 2]
