"""Tests for random forests on training sets that exceed the MLlib row limit for deep trees."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log2

from slotcast.models import forests, learners, trees
from slotcast.models.cross_validation import (
    fit_fold_models,
    build_model_input,
    build_training_arrays,
)
from slotcast.models.learners import Forest
from slotcast.models.splitting import Splitter
from slotcast.models.trees import TreeModel, add_predictions


def make_noisy_training_data(spark, n_rows):
    features = [f"x_{i}" for i in range(4)]
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id", *(f"rand({i}0) AS x_{i}" for i in range(4))
    )
    return build_model_input(
        df.selectExpr("*", "x_0 + x_1 + rand(99) / 5 AS demand"),
        features,
        ["id", "demand"],
    )


def collect_predictions(model, df):
    return (
        model.transform(df)
        .select("id", "prediction")
        .toArrow()
        .sort_by("id")["prediction"]
        .to_numpy()
    )


def test_deep_tree_on_large_input_is_completed_on_executors_and_uses_every_row(
    spark, monkeypatch
):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("grown from the driver")
    )
    train_df = make_noisy_training_data(spark, 60_000)
    model = Forest(max_depth=20, min_leaf_rows=2, trees=1).fit(train_df)
    leaves_df = (
        model.blocks[0]
        .model()
        .nodes(spark)
        .select("nodeData.*")
        .filter("split.featureIndex < 0")
    )
    assert leaves_df.agg(
        F.sum("rawCount"), F.min("rawCount"), floor(log2(F.max("id")))
    ).first() == (60_000, 2, 20)
    leaf_means_df = (
        model.transform(train_df).groupBy("prediction").agg(avg("demand").alias("mean"))
    )
    assert (
        leaf_means_df.filter("abs(mean - prediction) < 1e-9").count()
        == leaves_df.count()
        > 10_000
    )


def test_single_feature_tree_matches_mllib(spark, monkeypatch):
    df = spark.range(2000, numPartitions=2).selectExpr(
        "id", "id % 30 AS x", "sin(id % 30) + rand(1) AS demand"
    )
    train_df = build_model_input(df, ["x"], ["id", "demand"])
    forest = Forest(max_depth=6, min_leaf_rows=100, trees=1)
    expected = collect_predictions(forest.fit(train_df), train_df)
    monkeypatch.setattr(learners, "MAX_MLLIB_FOREST_ROWS", 0)
    assert collect_predictions(forest.fit(train_df), train_df) == pytest.approx(
        expected, abs=1e-12
    )


def test_predictions_are_unchanged_by_batching_subtree_threshold_and_save_load(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(learners, "MAX_MLLIB_FOREST_ROWS", 0)
    train_df = make_noisy_training_data(spark, 1000)
    model = Forest(max_depth=4, min_leaf_rows=2, trees=2).fit(train_df)
    expected = collect_predictions(model, train_df)
    weighted_rows = (
        add_predictions(train_df, {"odd": [(model, (col("id") % 2).cast("double"))]})
        .orderBy("id")
        .collect()
    )
    assert [row.odd for row in weighted_rows] == pytest.approx(
        expected * (np.arange(1000) % 2)
    )

    monkeypatch.setattr(forests, "MAX_SUBTREE_ROWS", 0)
    monkeypatch.setattr(trees, "MAX_BROADCAST_NODES", 1)
    Forest(max_depth=4, min_leaf_rows=2, trees=2, trees_per_batch=1).fit(train_df).save(
        spark, str(tmp_path)
    )
    loaded = TreeModel.load(spark, str(tmp_path))
    assert collect_predictions(loaded, train_df) == pytest.approx(expected, abs=1e-12)
    importances = loaded.top_features(spark, list("abcd")).collect()
    assert (
        sum(row.importance for row in importances) == (model.blocks[0].n_nodes - 2) / 2
    )


def test_features_are_sent_to_workers_as_float32_and_adjacent_values_stay_distinct(
    spark, monkeypatch
):
    monkeypatch.setattr(learners, "MAX_MLLIB_FOREST_ROWS", 0)
    df = spark.range(40, numPartitions=2).selectExpr(
        "id", "1 + id % 4 * pow(2, -23) AS x", "id % 4 AS demand"
    )
    train_df = build_model_input(df, ["x"], ["id", "demand"])
    assert (
        train_df.select(forests._features_as_float_array()).dtypes[0][1]
        == "array<float>"
    )
    assert (
        list(
            collect_predictions(
                Forest(max_depth=2, min_leaf_rows=2, trees=1).fit(train_df), train_df
            )
        )
        == [0, 1, 2, 3] * 10
    )


def test_nodes_sample_sqrt_of_features_uniformly():
    candidates = Splitter(
        seed=42, max_depth=20, min_leaf_rows=2, n_features=75, n_bins=32
    ).tried(np.arange(1, 50_001))
    assert candidates.shape == (50_000, 9) and np.diff(np.sort(candidates)).all()
    assert np.bincount(candidates.ravel()) == pytest.approx(np.full(75, 6000), rel=0.06)


def test_node_with_constant_labels_is_not_split():
    splitter = Splitter(seed=42, max_depth=20, min_leaf_rows=2, n_features=1, n_bins=32)
    assert (
        len(
            splitter.subtree(
                1, (np.arange(999) % 32).astype(np.uint8)[:, None], np.full(999, 0.1)
            )
        )
        == 1
    )


def test_fold_forests_bin_features_without_vector_conversion(spark, monkeypatch):
    monkeypatch.setattr(learners, "MAX_MLLIB_FOREST_ROWS", 0)
    df = spark.range(200).selectExpr(
        "1 AS is_train", "id AS row_id", "id", "id % 2 AS x", "id % 2 AS demand"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            forests,
            "vector_to_array",
            lambda *_: pytest.fail("the features went through a vector"),
        )
        forest = Forest(max_depth=1, min_leaf_rows=2, trees=1)
        fold_models = fit_fold_models(
            build_training_arrays(df, ["x"], n_folds=2), {"forest": forest}, n_folds=2
        )
    assert (
        list(
            collect_predictions(
                fold_models.models["forest"][0], build_model_input(df, ["x"], ["id"])
            )
        )
        == [0, 1] * 100
    )
