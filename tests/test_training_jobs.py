"""End-to-end tests for the tree model jobs, validated by accuracy on held-out rows."""

import inspect
import json
import math
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import GBTRegressionModel

from slotcast.cli import main
from slotcast.features.recipe import FEATURES
from slotcast.features.tables import FeatureTables
from slotcast.models.learners import TreeBudget
from slotcast.sources.delivery import CSV_HEADERS
from tests.helpers import get_sample_dir, read_shared_view
from tests.made_up_tables import make_edge_case_tables, write_tables

TREE_BUDGET = TreeBudget(boosting=3, forest=2)
SMALL_TREE_BUDGET_ARGS = ["--boosting-trees", "2", "--forest-trees", "1"]


@pytest.fixture(scope="module")
def tables():
    """Return the smallest sample with synthetic edge-case rows appended to each table. The added rows have NaN labels."""
    table_names = ("traffic_train", "traffic_test", "traffic_feed")
    sample = {
        name: pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet").to_pylist()
        for name in table_names
    }
    edge_case_rows = [
        {**row, "row_id": 2**40 + i, "message_id": 2**40 + i, "demand": math.nan}
        for i, row in enumerate(make_edge_case_tables()["traffic_feed"][:60])
    ]
    return {name: rows + edge_case_rows for name, rows in sample.items()}


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("data"), tables)


def sum_squared_error(prediction, demand):
    return ((prediction - demand) ** 2).sum(skipna=False)


def assert_halves_cell_mean_baseline_error(
    predictions, data_dir, columns=("prediction",)
):
    held_out = (
        read_shared_view(data_dir, "fold_fits")
        .query("fold == left_out")
        .dropna(subset="demand")
        .set_index("row_id")
    )
    predictions = predictions.set_index("row_id", verify_integrity=True)
    assert predictions.fold.to_dict() == held_out.fold.to_dict()
    errors = {
        column: sum_squared_error(predictions[column], held_out.demand)
        for column in columns
    }
    assert (
        max(errors.values())
        < sum_squared_error(held_out.geo.fillna(held_out.overall), held_out.demand) / 2
    )
    return errors


def assert_correlates_with_cell_hour_mean(forecast, data_dir):
    baseline = (
        read_shared_view(data_dir, "baseline")
        .query("origin == 'test'")
        .set_index("row_id")
        .prediction
    )
    assert set(forecast.index) == set(baseline.index) and np.isfinite(forecast).all()
    assert forecast.corr(baseline) > 0.8


def raise_interrupted_error(*args):
    raise InterruptedError("stopped for the test")


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """Write the smallest sample as raw CSV files, with the first row of each file duplicated."""
    directory = tmp_path_factory.mktemp("csv")
    for split in ("train", "test"):
        pdf = pd.read_parquet(
            f"{get_sample_dir('sf0.001')}/traffic_{split}.parquet",
            dtype_backend="pyarrow",
        )
        pdf.loc[5, ["geohash", "day_no"]] = None
        pd.concat([pdf, pdf.head(1)]).rename(columns=CSV_HEADERS).to_csv(
            directory / f"{split}.csv", index=False
        )
    return str(directory)


def read_submission(output_dir: Path):
    return (
        pd.concat(map(pd.read_csv, sorted(output_dir.glob("submission/part-*"))))
        .set_index("Index")
        .demand
    )


def test_cli_runs_both_stages_and_reuses_features_on_rerun(
    spark, csv_dir, tmp_path, monkeypatch
):
    command = [
        "run",
        "--csv",
        csv_dir,
        "--out",
        str(tmp_path),
        *SMALL_TREE_BUDGET_ARGS,
        "--models",
    ]
    main([*command, "boost_fast"])
    assert json.loads((tmp_path / "summary.json").read_text())["ensemble_weights"] == {
        "boost_fast": 1
    }

    monkeypatch.setattr(
        FeatureTables,
        "build",
        lambda *args, **kwargs: pytest.fail("stage one ran again"),
    )
    main([*command, "boost_sampled", "boost_deep", "--leak-free"])
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert (list(summary["models"]), summary["encoding_mode"]) == (
        ["boost_deep", "boost_sampled"],
        "refitted_per_fold",
    )
    submission = read_submission(tmp_path)
    duplicates = submission[submission.index.duplicated(keep=False)]
    assert len(duplicates) == 2 and duplicates.nunique() == 1
    assert_correlates_with_cell_hour_mean(submission, get_sample_dir("sf0.001"))


def test_cli_fit_and_predict(spark, data_dir, tmp_path):
    main(
        [
            "fit",
            "--data",
            data_dir,
            "--out",
            f"{tmp_path}/model",
            *SMALL_TREE_BUDGET_ARGS,
            "--models",
            "boost_deep",
            "forest",
        ]
    )
    readings_path = f"{data_dir}/traffic_test.parquet"
    main(
        [
            "predict",
            "--model",
            f"{tmp_path}/model",
            "--readings",
            readings_path,
            "--out",
            str(tmp_path),
        ]
    )
    assert_correlates_with_cell_hour_mean(
        pd.read_parquet(tmp_path / "forecasts").set_index("row_id").prediction, data_dir
    )


def test_cli_one_hot_encodes_observed_weather_categories(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    features_dir = f"{tmp_path}/features"
    main(["features", "--data", data_dir, "--out", features_dir, "--observed-weather"])
    main(
        [
            "train",
            "--features",
            features_dir,
            "--out",
            str(tmp_path),
            *SMALL_TREE_BUDGET_ARGS,
            "--models",
            "boost_fast",
        ]
    )
    weather_categories = sorted(set(read_shared_view(data_dir, "filled").weather))
    assert (
        list(
            json.loads((tmp_path / "features/manifest.json").read_text())[
                "weather_flags"
            ].values()
        )
        == weather_categories
    )
    assert json.loads((tmp_path / "summary.json").read_text())[
        "n_features"
    ] == 71 + len(weather_categories)


def test_cli_trains_on_external_feature_files(spark, tmp_path):
    pdf = pd.DataFrame(
        np.random.default_rng(0).random((400, 2)), columns=["fold", "speed, km/h"]
    ).rename_axis("Index")
    pdf[:300].assign(demand=pdf["speed, km/h"]).to_csv(tmp_path / "known.csv")
    pdf[300:].iloc[:, ::-1].to_csv(tmp_path / "wanted.csv")
    feature_files = f"{tmp_path}/known.csv", f"{tmp_path}/wanted.csv"
    main(
        [
            "train",
            "--feature-files",
            *feature_files,
            "--out",
            str(tmp_path),
            *SMALL_TREE_BUDGET_ARGS,
            "--models",
            "boost_deep",
        ]
    )
    assert read_submission(tmp_path).to_dict() == pytest.approx(
        pdf["speed, km/h"][300:].to_dict(), abs=0.15
    )
    assert pd.read_csv(
        *tmp_path.glob("feature_importance/part-*")
    ).feature.tolist() == ["speed, km/h", "fold"]


def test_cli_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    main(["jobs"])
    assert "demand_histogram" in capsys.readouterr().out
    main(["job", "demand_histogram", "--data", data_dir, "--out", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "demand_histogram")) == 50


def test_cli_train_exits_with_error_when_feature_tables_are_missing(
    spark, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="1"):
        main(["train", "--features", str(tmp_path), "--out", str(tmp_path)])
    assert "build the features first" in capsys.readouterr().err
