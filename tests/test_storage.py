"""Tests for scratch tables, saved feature tables and keyed tables."""

from pathlib import Path

import pytest

from slotcast.features.model import FeatureModel
from slotcast.features.tables import FeatureTables, read_manifest_source
from slotcast.session import concurrently
from slotcast.sources.storage import (
    IterativeScratchTable,
    find_latest_record_number,
    materialize,
    get_record_path,
    save_table,
    scratch_scope,
)
from slotcast.sources.tables import read_readings
from tests.helpers import assert_tables_equal, settings
from tests.made_up_tables import make_edge_case_tables, write_tables

SCHEMA = "id bigint, sent bigint, value string"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "other").write_text("not ours")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": tmp_path}), scratch_scope(spark):
            tables = concurrently(spark, [lambda: materialize(spark.range(3))] * 2)
            assert all(
                str(tmp_path) in file for table in tables for file in table.inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    save_table(spark.range(3), f"{tmp_path}/result")
    assert save_table(spark.range(5), f"{tmp_path}/result").count() == 5
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_iterative_scratch_table_keeps_only_latest_version(spark):
    scratch_table = IterativeScratchTable()
    first_df = scratch_table.store(spark.range(3))
    assert scratch_table.store(first_df.union(first_df)).count() == 6
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in first_df.inputFiles()
    )


def test_finds_latest_record_number_for_any_record_count(spark, tmp_path):
    for number in range(20):
        assert find_latest_record_number(spark, str(tmp_path)) == number
        Path(get_record_path(str(tmp_path), number + 1)).touch()


def test_external_csv_columns_are_matched_by_exact_header_name(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        'a,Index,A,demand,"b.`""c,",row_id\n1,7,2,0.5,inf,x\n,8,3,nan,4,5\n'
    )
    (tmp_path / "test.csv").write_text(
        'extra,row_id,"b.`""c,",A,a,Index\nx,1,2,3,4,9\n'
    )
    tables = FeatureTables.read_csv(
        spark, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"
    )
    assert tables.titles == ("a", "A", 'b.`"c,', "row_id")
    assert tables.train.collect() == [
        (7, 0.5, 1, 2, float("inf"), None),
        (8, None, None, 3, 4, 5),
    ]
    assert tables.test.collect() == [(9, 4, 3, 2, 1)]


@pytest.mark.parametrize(
    ("train", "test", "problem"),
    [
        ("Index,demand,a", None, "test file .* does not exist"),
        ("demand,a", "Index,a", "train file .* 'Index', but has 0"),
        ("Index,a", "Index,a", "train file .* 'demand', but has 0"),
        ("Index,demand,a", "Index,A", "test file .* 'a', but has 0"),
        ("Index,demand,a,a", "Index,a", "train file .* 'a', but has 2"),
        ("", "Index,a", "no feature column"),
    ],
)
def test_invalid_feature_files_raise_descriptive_errors(
    spark, tmp_path, train, test, problem
):
    for name, header in (("train", train), ("test", test)):
        if header is not None:
            (tmp_path / f"{name}.csv").write_text(header)
    with pytest.raises((ValueError, FileNotFoundError), match=problem):
        FeatureTables.read_csv(spark, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv")


@pytest.fixture
def build_tables(spark, tmp_path):
    readings = read_readings(
        spark, write_tables(tmp_path / "data", make_edge_case_tables())
    )
    model = FeatureModel.fit(readings, ["lanes", "hour_sin", "day_normalized"])
    return lambda name, **options: FeatureTables.build(
        readings, f"{tmp_path}/{name}", model=model, **options
    )


def test_csv_and_parquet_feature_tables_are_equal(build_tables):
    assert_tables_equal(
        build_tables("a", file_format="csv").tagged().toArrow(),
        build_tables("b").tagged().toArrow(),
    )


def test_test_table_columns_are_matched_by_name(spark, tmp_path, build_tables):
    test_df = materialize(build_tables("features").test)
    save_table(
        test_df.select(*reversed(test_df.columns)), f"{tmp_path}/features/test_features"
    )
    assert_tables_equal(
        FeatureTables.read(spark, f"{tmp_path}/features").test.toArrow(),
        test_df.toArrow(),
    )

    save_table(test_df.drop("lanes"), f"{tmp_path}/features/test_features")
    with pytest.raises(ValueError, match="lacks: lanes"):
        FeatureTables.read(spark, f"{tmp_path}/features")


def test_failed_rebuild_preserves_existing_tables_and_partial_writes_are_rejected(
    spark, tmp_path, build_tables, monkeypatch
):
    features_dir = f"{tmp_path}/features"
    with pytest.raises(FileNotFoundError, match="train feature table .* is missing"):
        FeatureTables.read(spark, features_dir)
    build_tables("features", source="first")
    assert read_manifest_source(spark, features_dir) == "first"

    def fail_after_first_write(spark, writes):
        writes[0]()
        raise InterruptedError

    monkeypatch.setattr("slotcast.features.tables.concurrently", fail_after_first_write)
    with pytest.raises(InterruptedError):
        build_tables("features", source="second")
    assert (
        read_manifest_source(spark, features_dir) == "first"
        and FeatureTables.read(spark, features_dir).test.count() == 300
    )

    Path(features_dir, "manifest.json").unlink()
    assert read_manifest_source(spark, features_dir) is None
    with pytest.raises(FileNotFoundError, match="not completely written"):
        FeatureTables.read(spark, features_dir)
