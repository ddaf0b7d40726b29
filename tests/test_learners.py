import inspect
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from slotcast.cli import table_jobs
from slotcast.models import cross_validation, trees
from slotcast.models.cross_validation import (
    cached_for_fitting,
    cross_validate,
    build_model_input,
)
from slotcast.models.learners import (
    FULL_BUDGET,
    LEARNERS,
    Boosting,
    Forest,
    TreeBudget,
    find_best_round,
    select_learners,
)
from slotcast.models.trees import TreeModel
from slotcast.plans.ingestion import delivery_to_submission
from tests.helpers import get_physical_plan, watching_writes

FEATURES = ["noise", "signal", "constant"]
STUMP_BOOSTING = Boosting(rate=0.3, max_depth=1, patience=2, trees=60)


@pytest.fixture(scope="module")
def table(spark):
    """Return a feature table whose demand is one feature plus random noise."""

    def pseudo_random(salt):
        return pmod(xxhash64("id", lit(salt)), 1000) / 1000

    is_train = col("id") < 400
    return spark.range(450, numPartitions=2).select(
        is_train.cast("int").alias("is_train"),
        col("id").alias("row_id"),
        when(
            is_train & (col("id") > 0),
            pseudo_random("signal") + pseudo_random("label") / 2,
        ).alias("demand"),
        when(col("id") % 9 > 0, pseudo_random("noise")).alias("noise"),
        pseudo_random("signal").alias("signal"),
        lit(float("inf")).alias("constant"),
    )


@pytest.fixture(scope="module")
def halves(table):
    df = build_model_input(
        table.dropna(subset="demand"), FEATURES, ["row_id", "demand"]
    ).cache()
    return df.filter("row_id % 2 = 0"), df.filter("row_id % 2 = 1")


def collect_predictions(model, df):
    return [row.prediction for row in model.transform(df).orderBy("row_id").collect()]


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("boost_deep", (0.03, 8, 20, 1.0, "0.8", 100)),
        ("boost_sampled", (0.03, 7, 5, 0.8, "0.8", None)),
        ("boost_fast", (0.05, 8, 1, 1.0, "all", 100)),
    ],
)
def test_boosting_hyperparameters(spark, name, wanted):
    get_param = LEARNERS[name].estimator(1).getOrDefault
    tree_params = map(
        get_param,
        ("maxDepth", "minInstancesPerNode", "subsamplingRate", "featureSubsetStrategy"),
    )
    assert (
        2 * get_param("stepSize"),
        *tree_params,
        LEARNERS[name].patience,
    ) == wanted and get_param("seed") == 42


def test_forest_hyperparameters(spark):
    param_names = (
        "maxDepth",
        "minInstancesPerNode",
        "subsamplingRate",
        "bootstrap",
        "featureSubsetStrategy",
        "seed",
    )
    assert tuple(map(LEARNERS["forest"].estimator(1).getOrDefault, param_names)) == (
        20,
        2,
        1.0,
        False,
        "sqrt",
        42,
    )


def test_jobs_default_to_full_tree_budget():
    job_params = [
        inspect.signature(job).parameters
        for job in (*table_jobs().values(), delivery_to_submission)
    ]
    assert (
        {params["budget"].default for params in job_params if "budget" in params}
        == {FULL_BUDGET}
        == {TreeBudget(2000, 500)}
    )


@pytest.fixture(scope="module")
def long_run(halves):
    """Return per-round validation errors of a single MLlib fit of ``STUMP_BOOSTING``, up to the early-stopping round."""
    errors = list(
        STUMP_BOOSTING.estimator(STUMP_BOOSTING.trees)
        .fit(halves[0])
        .evaluateEachIteration(halves[1], "squared")
    )
    return next(
        errors[:n]
        for n in range(1, STUMP_BOOSTING.trees)
        if n == find_best_round(errors[:n]) + STUMP_BOOSTING.patience
    )


def test_incremental_boosting_stops_at_same_round_as_single_fit(halves, long_run):
    assert len(long_run) > 2 * STUMP_BOOSTING.patience and STUMP_BOOSTING.boost(
        *halves
    )[1] == pytest.approx(long_run)


def test_early_stopping_respects_patience_without_refitting_trees(halves, monkeypatch):
    trees_per_fit, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda self, df: trees_per_fit.append(self.getMaxIter())
        or original_fit(self, df),
    )
    model, errors = Boosting(rate=0.3, max_depth=2, patience=100).boost(*halves)
    assert (
        sum(trees_per_fit)
        == model.getNumTrees
        == len(errors)
        == find_best_round(errors) + 100
        and len(trees_per_fit) > 1
    )


def test_best_round_model_survives_save_and_load(spark, halves, long_run, tmp_path):
    STUMP_BOOSTING.fit(*halves).save(spark, str(tmp_path))
    loaded_model = TreeModel.load(spark, str(tmp_path))
    assert loaded_model.blocks[0].model().getNumTrees == find_best_round(long_run)
    refitted_model = replace(
        STUMP_BOOSTING, patience=None, trees=find_best_round(long_run)
    ).fit(halves[0])
    assert collect_predictions(loaded_model, halves[1]) == pytest.approx(
        collect_predictions(refitted_model, halves[1]), abs=1e-12
    )


def test_forest_min_leaf_size_is_unchanged_on_large_input(spark):
    noise_exprs = [f"rand({i}) AS noise_{i}" for i in range(1, 5)]
    table = spark.range(70_000, numPartitions=2).selectExpr(
        "rand(0) AS demand", *noise_exprs
    )
    forest = Forest(max_depth=12, min_leaf_rows=2, trees=1).fit(
        build_model_input(table, table.columns[1:], ["demand"])
    )
    nodes_df = spark.read.parquet(f"{forest.blocks[0].stored(spark).source}/data")
    assert nodes_df.agg(
        F.min("nodeData.rawCount"), F.max("nodeData.rawCount")
    ).first() == (2, 70_000)


def test_large_forest_is_stored_and_broadcast_in_batches(halves, monkeypatch):
    monkeypatch.setattr(trees, "MAX_HELD_NODES", 0)
    monkeypatch.setattr(trees, "MAX_BROADCAST_NODES", 30)
    forest = Forest(max_depth=3, min_leaf_rows=2, trees=5, trees_per_batch=2).fit(
        halves[0]
    )
    assert all(isinstance(block.source, str) for block in forest.blocks)

    write_plans = []
    with watching_writes(lambda df: write_plans.append(get_physical_plan(df))):
        actual = collect_predictions(forest, halves[1])
    assert len(write_plans) == 2 and write_plans[1].count("UDF(") == 1
    tree_predictions = [
        collect_predictions(tree, halves[1])
        for block in forest.blocks
        for tree in block.model().trees
    ]
    assert len(tree_predictions) == 5 and tree_predictions[:2] != tree_predictions[2:4]
    assert actual == pytest.approx(np.mean(tree_predictions, axis=0))


def test_feature_importance_counts_every_split(spark, halves):
    model = Boosting(rate=0.3, max_depth=2, trees=3).fit(halves[0])
    ranking = model.top_features(spark, FEATURES).collect()
    assert (ranking[0].feature, ranking[-1].importance) == ("signal", 0)
    assert sum(row.importance for row in ranking) == (model.blocks[0].n_nodes - 3) / 2


def test_cross_validation_predicts_train_out_of_fold_and_averages_folds_for_test(table):
    learners = {
        "boost": Boosting(rate=0.3, max_depth=2, trees=2),
        "forest": Forest(max_depth=3, min_leaf_rows=2, trees=2),
    }
    models, predictions = cross_validate(table, FEATURES, learners, n_folds=3)
    predictions = predictions.orderBy("row_id").collect()
    assert [row.row_id for row in predictions] == list(range(1, 450))
    input_df = build_model_input(table.filter("row_id > 0"), FEATURES, ["row_id"])
    for name, fold_models in models.models.items():
        fold_predictions = np.array(
            [collect_predictions(model, input_df) for model in fold_models]
        ).T
        expected = [
            by_fold[row.fold] if row.is_train else by_fold.mean()
            for row, by_fold in zip(predictions, fold_predictions, strict=True)
        ]
        assert [row[name] for row in predictions] == pytest.approx(expected)


def test_duplicate_row_ids_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(cross_validation, "MAX_PARTITION_ROWS", 1000)
    df = spark.range(9000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, -1, id) AS row_id"
    )
    with cached_for_fitting(df, LEARNERS["forest"]) as cached_df:
        partition_sizes = [
            row["count"]
            for row in cached_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1600


def test_cross_validation_raises_on_too_few_labels(table):
    with pytest.raises(ValueError, match="at least two folds"):
        cross_validate(
            table.filter("row_id < 2"), FEATURES, select_learners(["forest"])
        )


def test_select_learners_uses_canonical_order_and_applies_budget():
    learners = select_learners(
        ["forest", "boost_fast"], TreeBudget(boosting=7, forest=3)
    )
    assert [(name, learner.trees) for name, learner in learners.items()] == [
        ("boost_fast", 7),
        ("forest", 3),
    ]
    with pytest.raises(ValueError, match="Choose one or more"):
        select_learners(["linear"])
