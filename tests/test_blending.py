import csv
import itertools
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from slotcast.models import blending
from slotcast.models.learners import MODEL_NAMES
from slotcast.operators.metrics import compute_r2_by_key
from slotcast.plans import ensembling
from slotcast.sources.tables import create_small_df
from tests.helpers import assert_matches_sql, get_physical_plan, settings
from tests.made_up_tables import make_edge_case_tables, write_tables

LABELS = np.array([0.2, 0.4, 0.6, 0.8])


def choose_blend_from_errors(spark, *errors):
    names = [f"m{i}" for i in range(len(errors))]
    rows = np.column_stack([LABELS, *(LABELS + error for error in errors)]).tolist()
    return blending.choose_blend(
        create_small_df(
            spark, rows, ", ".join(f"{name} double" for name in ["demand", *names])
        ),
        names,
    )


def read_submission_parts(submission_dir):
    return [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(Path(submission_dir).glob("part-*"))
    ]


def test_grid_sizes():
    assert [len(blending.build_weight_grid(n_models)) for n_models in (1, 2, 3, 4)] == [
        1,
        21,
        231,
        286,
    ]
    assert all(
        sum(weights) == pytest.approx(1) for weights in blending.build_weight_grid(4)
    )
    with pytest.raises(ValueError, match="one to 4 models"):
        blending.build_weight_grid(5)


def test_opposite_errors_cancel(spark):
    blend = choose_blend_from_errors(spark, 0.1, -0.3)
    assert (list(blend.weights.values()), blend.choice, blend.r2) == (
        [0.75, 0.25],
        "weighted",
        pytest.approx(1),
    )


def test_tie_break_selects_lexicographically_smallest_weights(spark):
    assert list(choose_blend_from_errors(spark, 0.1, 0.1).weights.values()) == [0, 1]


def test_selects_average_when_equal_weights_are_optimal(spark):
    blend = choose_blend_from_errors(
        spark, [0.2, -0.1, -0.1, 0], [-0.1, 0.2, -0.1, 0], [-0.1, -0.1, 0.2, 0]
    )
    assert (blend.choice, blend.r2) == ("average", pytest.approx(1))


def test_single_model_gets_full_weight(spark):
    assert choose_blend_from_errors(spark, 0.1) == blending.Blend(
        {"m0": 1}, "single", pytest.approx(0.8)
    )


def test_r2_is_not_squared_correlation(spark):
    predictions_df = create_small_df(
        spark,
        np.column_stack([LABELS, LABELS - 0.3]).tolist(),
        "demand double, prediction double",
    )
    assert compute_r2_by_key(predictions_df, []).first().r2 == pytest.approx(-0.8)


@pytest.mark.parametrize("seed", range(20))
def test_solved_weights_satisfy_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    errors = (
        rng.normal(size=(rng.integers(2, 30), 4))
        @ rng.normal(size=(4, 4))
        * 10.0 ** rng.integers(-6, 6)
    )
    if seed % 3 == 0:
        errors[:, 3] = errors[:, 1]
    gram_matrix = errors.T @ errors
    moments = {
        name: gram_matrix[pair] for name, pair in blending.product_columns(4).items()
    }
    weights = np.array(blending.solve_optimal_weights(moments, 4))
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert (
        gram_matrix @ weights
    ).min() >= weights @ gram_matrix @ weights - 1e-9 * gram_matrix.trace()


def test_refined_weights_match_reported_r2_and_outperform_grid_search(spark, tmp_path):
    data_dir = write_tables(tmp_path / "odd", make_edge_case_tables())
    refined = (
        ensembling.refine_blend_weights(spark, data_dir)
        .toPandas()
        .set_index("model_name")
    )
    samples = ensembling.align_predictions(spark, data_dir).toPandas().dropna()
    error = samples[list(MODEL_NAMES)] @ refined.weight - samples.demand
    assert refined.r2.tolist() == pytest.approx(
        [1 - (error**2).mean() / samples.demand.var(ddof=0)] * 4
    )
    assert (
        refined.r2.iloc[0]
        > ensembling.blend_grid_scores(spark, data_dir).toPandas().r2.max()
    )
    assert ensembling.refine_blend_weights(
        spark, write_tables(tmp_path / "empty", {})
    ).isEmpty()


def test_rerun_overwrites_submission_and_summary(spark, tmp_path):
    tables = make_edge_case_tables()
    ensembling.blend_and_submit(
        spark, write_tables(tmp_path / "first", tables), str(tmp_path / "out")
    )
    tables["submission_template"] = tables["submission_template"][10:13]
    ensembling.blend_and_submit(
        spark, write_tables(tmp_path / "second", tables), str(tmp_path / "out")
    )

    assert [
        row[0]
        for part in read_submission_parts(tmp_path / "out/submission")
        for row in part[1:]
    ] == ["10", "11", "12"]
    summary = json.loads((tmp_path / "out/summary.json").read_text())
    assert summary["submission_shape"] == [3, 2]
    assert (
        list(summary["models"])
        == list(summary["ensemble_weights"])
        == list(MODEL_NAMES)
    )
    assert summary["final_score"] == pytest.approx(100 * summary["final_r2"])


def test_error_correlation_plan_size_is_independent_of_model_count(spark, tmp_path):
    rng = np.random.default_rng(0)
    labels = make_edge_case_tables()["blend_labels"][:30]
    plans = []
    for n_models in (2, 70):
        predictions = [
            {
                "sample_id": label["sample_id"],
                "model_name": f"model {i}",
                "prediction": rng.random(),
            }
            for label in labels
            for i in range(n_models)
        ]
        data_dir = write_tables(
            tmp_path / str(n_models), {"blend_labels": labels, "blend_oof": predictions}
        )
        correlation_df = ensembling.model_error_correlation(spark, data_dir)
        plans.append(get_physical_plan(correlation_df))
    assert_matches_sql(correlation_df, ensembling.model_error_correlation, data_dir)
    assert correlation_df.count() == 2415 and plans[0].count("#") == plans[1].count("#")


def brute_force_submission(tables):
    """Yield each target's available models and blended prediction, grid-searching weights on out-of-fold samples."""

    def pivot_predictions(table_name, key_column, keys):
        rows = pd.DataFrame(
            tables[table_name], columns=[key_column, "model_name", "fold", "prediction"]
        ).drop_duplicates()
        rows = rows.astype({"prediction": float}).query("abs(prediction) < inf")
        return rows.pivot_table("prediction", key_column, "model_name").reindex(
            index=keys, columns=MODEL_NAMES
        )

    demand = pd.Series(
        {row["sample_id"]: row["demand"] for row in tables["blend_labels"]}
    )
    oof = pivot_predictions("blend_oof", "sample_id", demand.index)
    test = pivot_predictions(
        "blend_test",
        "target_id",
        [row["target_id"] for row in tables["submission_template"]],
    )
    available = [
        name for name in MODEL_NAMES if oof[name].count() and test[name].count()
    ]
    samples = oof[available].dropna()
    for target_id, predictions in test[available].iterrows():
        valid_predictions = predictions.dropna()
        if valid_predictions.empty:
            yield target_id, "", None
            continue
        steps, errors = 10 if len(valid_predictions) == 4 else 20, samples[
            valid_predictions.index
        ].sub(demand[samples.index], axis=0).to_numpy()
        grid = [
            point
            for point in itertools.product(
                range(steps + 1), repeat=len(valid_predictions)
            )
            if sum(point) == steps
        ]
        candidate_weights = [
            np.full(len(valid_predictions), 1 / len(valid_predictions)),
            *(np.array(grid) / steps),
        ]
        best_weights = min(
            candidate_weights, key=lambda weights: np.square(errors @ weights).sum()
        )
        yield target_id, "+".join(valid_predictions.index), pytest.approx(
            max(valid_predictions @ best_weights, 0)
        )


@pytest.mark.parametrize(
    ("is_delivered", "unavailable"),
    [
        (lambda row: True, []),
        (
            lambda row: (row["model_name"], "fold" in row) != ("forest", False),
            ["forest"],
        ),
        (
            lambda row: row["model_name"] == "boost_deep" or "fold" not in row,
            list(MODEL_NAMES[1:]),
        ),
        (
            lambda row: "fold" in row
            or (row["sample_id"] % 3 == 0) == (row["model_name"] == "forest"),
            [],
        ),
        (lambda row: False, list(MODEL_NAMES)),
    ],
    ids=["all", "three", "one", "no shared sample", "none"],
)
def test_submission_falls_back_to_available_models(
    spark, tmp_path, is_delivered, unavailable
):
    tables = make_edge_case_tables()
    tables |= {
        name: list(filter(is_delivered, tables[name]))
        for name in ("blend_oof", "blend_test")
    }
    data_dir = write_tables(tmp_path, tables)
    actual = sorted(
        ensembling.submit_available_models(spark, data_dir, f"{tmp_path}/out").collect()
    )
    assert actual == list(brute_force_submission(tables))

    summary = json.loads((tmp_path / "out/summary.json").read_text())
    assert summary["unavailable_models"] == unavailable
    assert set(summary["blends"]) == {row.models for row in actual} - {""}
    written_rows = [
        row
        for part in read_submission_parts(tmp_path / "out/submission")
        for row in part[1:]
    ]
    assert [
        (int(target_id), float(demand) if demand else None)
        for target_id, demand in written_rows
    ] == [row[::2] for row in actual]
