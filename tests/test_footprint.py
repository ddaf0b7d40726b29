"""Tests for the storage, cache and shuffle footprint of training and feature fitting."""

import threading
import time
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_set, expr, lit, spark_partition_id

from slotcast.features.model import FeatureModel
from slotcast.features.recipe import FEATURES
from slotcast.features.tables import feature_table
from slotcast.models.cross_validation import (
    FIT_BYTES_SETTING,
    cached_for_fitting,
    cross_validate_leak_free,
    fit_fold_models,
    build_training_data,
)
from slotcast.models.learners import Boosting
from slotcast.operators import skew
from slotcast.operators.lookup import BROADCAST_BUDGET_SETTING
from slotcast.operators.target import TargetStatistics
from slotcast.plans import encoding
from tests.helpers import get_physical_plan, get_sample_dir, settings, watching_writes

LOW_MEMORY_SETTINGS = {FIT_BYTES_SETTING: 1}
STUMP = Boosting(rate=0.1, max_depth=1, trees=1)


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(200).selectExpr(
        "1 AS is_train", "id AS row_id", "id / 7 AS demand", "id / 3 AS x"
    )


@pytest.fixture(scope="module")
def wide_table(table):
    return table.selectExpr("*", *(f"row_id % 3 AS {name}" for name in FEATURES))


@pytest.fixture
def overlaps(monkeypatch):
    """Record the number of concurrent boosting fits as each one starts, including the new fit."""
    active_threads = set()
    concurrency_counts = []
    original_fit = Boosting.fit

    def fit_spy(_, train, held_out=None):
        active_threads.add(threading.get_ident())
        concurrency_counts.append(len(active_threads))
        time.sleep(0.1)
        model = original_fit(STUMP, train)
        active_threads.remove(threading.get_ident())
        return model

    monkeypatch.setattr(Boosting, "fit", fit_spy)
    return concurrency_counts


@pytest.fixture(scope="module")
def readings(spark):
    """Return synthetic readings for 500 geohash cells, ordered by time."""
    column_exprs = (
        "id AS row_id",
        "string(id % 500) AS geohash",
        "1 AS day_no",
        "concat(id div 500, ':0') AS clock",
    )
    return spark.range(6000).selectExpr(*column_exprs, "id / 7 AS demand")


@pytest.fixture
def cells_by_task(monkeypatch):
    """Record the geohashes in each partition when target statistics are fitted, targeting 1,000 rows per partition."""
    partition_geohashes = []
    original_fit_for = TargetStatistics.fit_for

    def fit_for_spy(df, *args, **kwargs):
        partitions_df = (
            df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(collect_set("geohash"))
        )
        partition_geohashes.extend(
            geohashes for _, geohashes in partitions_df.collect()
        )
        return original_fit_for(df, *args, **kwargs)

    monkeypatch.setattr(skew, "CLUSTER_ROWS", 1000)
    monkeypatch.setattr(TargetStatistics, "fit_for", fit_for_spy)
    return partition_geohashes


def test_folds_are_fitted_sequentially_only_when_memory_is_low(spark, table, overlaps):
    train_df = build_training_data(table, ["x"], n_folds=3)
    with settings(spark, LOW_MEMORY_SETTINGS):
        fit_fold_models(train_df, {"stump": STUMP}, n_folds=3)
    assert overlaps == [1, 1, 1]
    fit_fold_models(train_df, {"stump": STUMP}, n_folds=3)
    assert max(overlaps) > 1


def test_model_input_is_stored_by_column_and_cached_in_single_precision(table):
    written_dfs = []
    with watching_writes(written_dfs.append):
        train_df = build_training_data(table, ["x"])
    assert [df.dtypes[-1][1] for df in written_dfs] == ["float"]
    with cached_for_fitting(train_df, STUMP) as cached_df:
        assert "Project" in get_physical_plan(cached_df).split("InMemoryTableScan")[0]
        assert (
            cached_df.orderBy(col("row_id")).collect()
            == train_df.orderBy(col("row_id")).collect()
        )


def test_feature_fitting_uses_bounded_partitions_clustered_by_geohash(
    spark, readings, cells_by_task
):
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    FeatureModel.fit(readings, ["geo_hour_demand_mean"])
    assert len(cells_by_task) == 6 and sum(map(len, cells_by_task)) == 500
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


def test_salting_spreads_skewed_key_across_partitions(readings, monkeypatch):
    monkeypatch.setattr(skew, "CLUSTER_ROWS", 500)
    salted_df = skew.repartition_with_salt(
        readings.withColumn("geohash", expr("if(row_id % 3 = 0, NULL, geohash)")),
        "geohash",
    )
    partition_sizes = [
        row["count"]
        for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1000


def test_leak_free_views_are_materialized_one_at_a_time_when_memory_is_low(
    spark, wide_table, overlaps, tmp_path
):
    def count_materialized_views():
        files = tmp_path.rglob("*.parquet")
        return len(
            {file.parent for file in files if len(pq.read_schema(file)) > len(FEATURES)}
        )

    view_counts = []
    with settings(spark, LOW_MEMORY_SETTINGS), patch(
        "slotcast.sources.storage.shared_folder", return_value=str(tmp_path)
    ):
        with watching_writes(
            lambda df: "stump" in df.columns
            and view_counts.append(count_materialized_views())
        ):
            _, predictions_df = cross_validate_leak_free(
                wide_table, FEATURES, {"stump": STUMP}, n_folds=2
            )
    assert (
        overlaps == [1, 1]
        and view_counts == [1, 1, 0]
        and predictions_df.count() == 200
    )


def test_out_of_fold_statistics_use_partitions_clustered_by_geohash(
    spark, readings, cells_by_task, tmp_path
):
    readings.write.parquet(f"{tmp_path}/traffic_train.parquet")
    assert encoding.out_of_fold_encodings(spark, str(tmp_path)).count() == 6000
    assert len(cells_by_task) == 6 and sum(map(len, cells_by_task)) == 500


def test_round_robin_repartition_is_skipped_before_shuffle_join(spark, readings):
    model = FeatureModel.fit(readings, ["geo_demand_mean"])
    tagged_df = readings.withColumn("is_train", lit(1))
    assert "RoundRobinPartitioning" in get_physical_plan(
        feature_table(model, tagged_df)
    )
    with settings(spark, {BROADCAST_BUDGET_SETTING: 0}):
        assert "RoundRobinPartitioning" not in get_physical_plan(
            feature_table(model, tagged_df)
        )
