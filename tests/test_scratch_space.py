"""Tests that intermediate tables and shuffle files are deleted once they are no longer needed."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotcast.features.model import PART_ROWS_CONFIG_KEY, FeatureModel
from slotcast.features.tables import feature_table
from slotcast.models.learners import TreeBudget
from slotcast.operators.lookup import BROADCAST_BUDGET_SETTING
from slotcast.sources import storage
from slotcast.sources.tables import read_readings
from tests.helpers import assert_tables_equal, settings

FEATURES = ("geo_hour_demand_mean",)
SINGLE_TREE_BUDGET = TreeBudget(1, 0)
N_TRAIN, N_TEST, N_CELLS = 900, 300, 40


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write four days of synthetic readings. The last day is the test table; the feed contains all four days."""
    directory = tmp_path_factory.mktemp("readings")
    readings = spark.range(N_TRAIN + N_TEST, numPartitions=1).selectExpr(
        "id AS row_id",
        f"concat('cell_', id % {N_CELLS}) AS geohash",
        f"int(id div {N_TEST}) AS day_no",
        "concat(id % 7, ':0') AS clock",
        f"id % {N_CELLS} / 50 + id % 7 / 10 AS demand",
        "'Street' AS road_type",
        "2 AS lanes",
        "'Allowed' AS large_vehicles",
        "'No' AS landmarks",
        "if(id % 3 = 0, NULL, id / 40) AS temperature",
        "'Sunny' AS weather",
    )
    readings.filter(f"row_id < {N_TRAIN}").write.parquet(
        f"{directory}/traffic_train.parquet"
    )
    readings.filter(f"row_id >= {N_TRAIN}").drop("demand").write.parquet(
        f"{directory}/traffic_test.parquet"
    )
    feed_df = readings.selectExpr(
        "row_id AS message_id", "timestamp_ntz'2024-01-01' AS received_at", "*"
    )
    feed_df.write.parquet(f"{directory}/traffic_feed.parquet")
    return str(directory)


@pytest.fixture
def scratch(monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "scratch"))
    return tmp_path / "scratch"


@pytest.fixture
def joined(monkeypatch):
    """Record the input row count of each ``FeatureModel.transform`` call."""
    row_counts = []
    original_transform = FeatureModel.transform

    def transform_spy(model, readings, keep):
        row_counts.append(readings.count())
        return original_transform(model, readings, keep)

    monkeypatch.setattr(FeatureModel, "transform", transform_spy)
    return row_counts


def two_batch_shuffle_conf(spark, n_rows):
    """Return a context manager that disables broadcast joins and splits ``n_rows`` readings into two batches."""
    rows_per_core = n_rows // (2 * spark.sparkContext.defaultParallelism) + 1
    return settings(
        spark, {BROADCAST_BUDGET_SETTING: 0, PART_ROWS_CONFIG_KEY: rows_per_core}
    )


def count_stored_rows(directory, column):
    """Count the rows in all Parquet files under ``directory`` whose schema contains ``column``."""
    file_metadata = map(pq.read_metadata, directory.rglob("*.parquet"))
    return sum(
        metadata.num_rows
        for metadata in file_metadata
        if column in metadata.schema.names
    )


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        file.name
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
    }


def test_feature_fit_cleans_up_intermediate_tables(spark, data_dir, scratch):
    FeatureModel.fit(
        read_readings(spark, data_dir), ["geo_hour_encoded", "geo_hour_demand_mean"]
    )
    assert sum(any(table_dir.iterdir()) for table_dir in scratch.iterdir()) == 2
    assert (
        count_stored_rows(scratch, "day_no")
        == count_stored_rows(scratch, "range_no")
        == 0
    )


def test_shuffle_files_are_deleted_after_batch_is_materialized(spark):
    initial_files = list_shuffle_files(spark)
    batch_df = spark.range(100).repartition(3)
    materialized_df = storage.materialize(
        storage.ChunkedTable(spark, [lambda: batch_df] * 2)
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - initial_files
    assert materialized_df.count() == 200


def test_batched_features_match_unbatched_with_null_geohashes_and_duplicates(
    spark, data_dir
):
    readings = read_readings(spark, data_dir).replace(
        {"cell_1": None, "cell_2": "nan", "cell_3": ""}, subset="geohash"
    )
    readings = readings.union(readings.filter("row_id < 60"))
    model = FeatureModel.fit(
        readings,
        ["temperature", "geo_frequency", "geo_hour_encoded", "geo_hour_demand_mean"],
    )
    expected = feature_table(model, readings).toArrow()
    with two_batch_shuffle_conf(spark, len(expected)):
        chunked_table = model.in_parts(readings, feature_table)
        assert len(chunked_table.parts) == 2
        assert_tables_equal(storage.materialize(chunked_table).toArrow(), expected)
