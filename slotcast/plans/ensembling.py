"""Jobs that evaluate and blend externally generated predictions stored in long format.

Rows are deduplicated, and null or non-finite predictions are treated as missing. Blends are selected and
scored on the samples that have predictions from all four models.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from slotcast.functions.numeric import clip_lower, double
from slotcast.models import blending
from slotcast.models.learners import MODEL_NAMES
from slotcast.models.reporting import METRICS, blend_and_write, evaluate, run_summary
from slotcast.operators import metrics
from slotcast.operators.correlation import pearson_corr
from slotcast.operators.folds import N_FOLDS
from slotcast.session import concurrently
from slotcast.sources.outputs import check_submission, write_submission
from slotcast.sources.storage import (
    drafting,
    materialize,
    resolve_output_dir,
    read_json,
    write_json,
)
from slotcast.sources.tables import read_table, create_small_df

log = logging.getLogger(__name__)

_MODEL_COLUMNS = {name: name for name in MODEL_NAMES}


def _read_aligned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    wide_df = blending.pivot_by_model(
        read_table(spark, data_dir, "blend_oof"), "sample_id", _MODEL_COLUMNS
    )
    return read_table(spark, data_dir, "blend_labels").join(
        wide_df, "sample_id", "left"
    )


def _read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    wide_df = blending.pivot_by_model(
        fold_average_predictions(spark, data_dir), "target_id", _MODEL_COLUMNS
    )
    return (
        read_table(spark, data_dir, "submission_template")
        .select("target_id")
        .join(wide_df, "target_id", "left")
    )


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = blending.filter_finite_predictions(
        read_table(spark, data_dir, "blend_oof")
    ).dropDuplicates(["sample_id", "model_name"])
    return predictions_df.join(read_table(spark, data_dir, "blend_labels"), "sample_id")


def _compute_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_fold_scores(_read_labelled_predictions(spark, data_dir))


def _score_blend_candidates(
    spark: SparkSession, data_dir: str, candidates: Sequence[dict]
) -> DataFrame:
    return blending.score_candidates(
        blending.compute_error_moments(
            _read_aligned_predictions(spark, data_dir), MODEL_NAMES
        ),
        candidates,
    )


def _weight_columns() -> list[Column]:
    return [col("weights")[i].alias(f"w_{name}") for i, name in enumerate(MODEL_NAMES)]


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labelled sample with each model's out-of-fold prediction, or null if it is missing."""
    return _read_aligned_predictions(spark, data_dir)


def fold_average_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the test predictions for each target and model over the folds that produced one."""
    return blending.average_folds(
        read_table(spark, data_dir, "blend_test"), "target_id"
    )


def check_submission_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets whose test predictions are ``missing``, ``incomplete`` or ``unwanted``; empty if all are valid."""
    is_valid = col("model_name").isin(*MODEL_NAMES) & col("fold").between(
        0, N_FOLDS - 1
    )
    # A bitmask with one bit per model and fold counts distinct predictions in a single aggregation.
    bit_index = (
        array_position(lit(list(MODEL_NAMES)), col("model_name")) - 1
    ) * N_FOLDS + col("fold")
    counts_df = (
        blending.filter_finite_predictions(read_table(spark, data_dir, "blend_test"))
        .filter(is_valid)
        .groupBy("target_id")
        .agg(
            bit_count(bit_or(F.pow(2, bit_index).cast("bigint"))).alias("n_predictions")
        )
    )
    expected_df = read_table(spark, data_dir, "submission_template").select(
        "target_id", lit(True).alias("wanted")
    )
    problem = (
        when(isnull("wanted"), "unwanted")
        .when(isnull("n_predictions"), "missing")
        .when(col("n_predictions") < len(MODEL_NAMES) * N_FOLDS, "incomplete")
    )
    checked_df = expected_df.join(counts_df, "target_id", "full").select(
        "target_id", problem.alias("problem"), "n_predictions"
    )
    return checked_df.dropna(subset="problem").fillna({"n_predictions": 0})


def fold_r2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's R2 on each held-out fold, relative to that fold's label mean."""
    return metrics.build_fold_report(_compute_fold_scores(spark, data_dir))


def model_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's cross-validated R2 and score on the samples it predicts; ``is_best`` flags the best model."""
    summary_df = materialize(
        metrics.summarize_cv_scores(_compute_fold_scores(spark, data_dir))
    )
    model_order = nullif(
        array_position(lit(list(MODEL_NAMES)), col("model_name")), lit(0)
    )
    best_row = summary_df.orderBy(
        metrics.desc_by_metric("oof_r2"), model_order.asc_nulls_last(), "model_name"
    ).first()
    return summary_df.withColumn(
        "is_best",
        col("model_name").eqNullSafe(best_row["model_name"] if best_row else None),
    )


def blend_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2 for all 286 weightings of the four models in steps of 0.1; ``is_best`` flags the best one."""
    scored_df = _score_blend_candidates(
        spark, data_dir, blending.build_candidates(MODEL_NAMES, choices=["weighted"])
    )
    tenths_cols = [
        F.round(col("weights")[i] * 10).cast("int").alias(f"tenths_{name}")
        for i, name in enumerate(MODEL_NAMES)
    ]
    return scored_df.select(
        *tenths_cols, "r2", blending.is_best_candidate("models").alias("is_best")
    )


def ensemble_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best weighted blend, the simple average and the best single model, and flag the selected one."""
    scored_df = _score_blend_candidates(
        spark, data_dir, blending.build_candidates(MODEL_NAMES)
    )
    flagged_df = scored_df.withColumns(
        {
            "best_of_kind": blending.is_best_candidate("choice"),
            "is_chosen": blending.is_best_candidate("models"),
        }
    )
    best_df = flagged_df.filter("best_of_kind").withColumn(
        "score", metrics.score(col("r2"))
    )
    return best_df.select(
        col("choice").alias("candidate"), *_weight_columns(), "r2", "score", "is_chosen"
    )


def ensemble_by_available_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best ensemble for each of the 15 model subsets, to show each model's contribution."""
    best_df = blending.select_best_per_subset(
        _read_aligned_predictions(spark, data_dir), MODEL_NAMES
    )
    return best_df.select("models", "choice", *_weight_columns(), "r2")


def blend_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fold, tune the blend weights on the other folds and report their tuning and holdout R2."""
    fold_moments_df = blending.compute_error_moments(
        _read_aligned_predictions(spark, data_dir), MODEL_NAMES, ["fold"]
    )
    scored_df = blending.score_candidates(
        fold_moments_df, blending.build_candidates(MODEL_NAMES, choices=["weighted"])
    )
    scored_df = scored_df.withColumns({"n_samples": col("n"), "holdout_r2": col("r2")})

    fold_window = Window.partitionBy("preference").orderBy("fold")
    tuning_df = metrics.leave_one_out_moments(scored_df, fold_window).withColumn(
        "r2", metrics.r2_from_moments(col("sse"))
    )
    best_df = tuning_df.withColumn(
        "is_chosen", blending.is_best_candidate("fold")
    ).filter(col("is_chosen") & (col("n") > 0))
    return best_df.select(
        "fold",
        "n_samples",
        *_weight_columns(),
        col("r2").alias("tuning_r2"),
        "holdout_r2",
    )


def refine_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the optimal non-negative weights that sum to 1, without a grid, and return them with their R2."""
    moments_df = materialize(
        blending.compute_error_moments(
            _read_aligned_predictions(spark, data_dir), MODEL_NAMES
        )
    )
    row = moments_df.first()
    if row is None:
        return create_small_df(spark, [], "model_name string, weight double, r2 double")
    weights = lit(blending.solve_optimal_weights(row.asDict(), len(MODEL_NAMES)))
    r2 = metrics.r2_from_moments(
        blending.blend_squared_error(weights, len(MODEL_NAMES))
    )
    weights_by_model = map_from_arrays(lit(list(MODEL_NAMES)), weights)
    return moments_df.select(
        explode(weights_by_model).alias("model_name", "weight"), r2.alias("r2")
    )


def model_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of models, compute the error correlation and the R2 of their average on their shared samples.

    Predictions stay in long format and are paired within each sample, so the query plan is independent of
    the number of models.
    """
    labelled_df = _read_labelled_predictions(spark, data_dir)
    model_error = struct(
        "model_name", (col("prediction") - col("demand")).alias("error")
    )
    samples_df = labelled_df.groupBy("sample_id", "demand").agg(
        sort_array(collect_list(model_error)).alias("models")
    )
    subsequent_models = F.slice("models", col("position") + 2, size("models"))
    pairs_df = samples_df.select(
        "*", posexplode("models").alias("position", "a")
    ).withColumn("b", explode(subsequent_models))
    errors = col("a.error"), col("b.error")
    pair_stats_df = pairs_df.groupBy(
        col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
    ).agg(
        *metrics.label_moments(col("demand")),
        pearson_corr(*errors).alias("error_correlation"),
        F.sum(((errors[0] + errors[1]) / 2) ** 2).alias("sse"),
    )
    average_r2 = metrics.r2_from_moments(col("sse")).alias("average_r2")
    return pair_stats_df.select(
        "model_a",
        "model_b",
        col("n").alias("n_samples"),
        "error_correlation",
        average_r2,
    )


def blend_and_submit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the blend, apply it to the fold-averaged test predictions, and write the submission and summary.

    A target's demand is null if a model with positive weight has no prediction for it.
    """
    targets_df = read_table(spark, data_dir, "submission_template").select("target_id")
    oof_df = materialize(_read_aligned_predictions(spark, data_dir))
    output_path = resolve_output_dir(spark, output_dir, "blend")
    return blend_and_write(
        oof_df,
        _read_test_predictions(spark, data_dir),
        targets_df,
        MODEL_NAMES,
        output_path,
    )[1]


def submit_available_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a submission from the available models, blending each target from the models that predict it.

    A model is available if it predicts at least one labelled sample and one target. Each model subset gets its own
    weights, tuned on the samples that all available models predict. Targets without any prediction get a null demand.
    """
    loaders = [
        lambda: materialize(_read_aligned_predictions(spark, data_dir)),
        lambda: materialize(_read_test_predictions(spark, data_dir)),
    ]
    oof_df, forecast_df = concurrently(spark, loaders)
    counts = [df.agg(*map(count, MODEL_NAMES)).first() for df in (oof_df, forecast_df)]
    available = [
        name
        for name, *model_counts in zip(MODEL_NAMES, *counts, strict=True)
        if all(model_counts)
    ]
    unavailable = [name for name in MODEL_NAMES if name not in available]
    if unavailable:
        log.warning("Going on without %s", ", ".join(unavailable))

    blends = blending.choose_blend_per_subset(oof_df, available)
    subset_key = concat_ws("+", *(when(isnotnull(name), name) for name in available))
    blend_cases = [
        when(col("models") == subset, clip_lower(blend.column()))
        for subset, blend in blends.items()
    ]
    demand = coalesce(*blend_cases, double(None)).alias("demand")
    result_df = forecast_df.withColumn("models", subset_key).select(
        "target_id", "models", demand
    )

    target_counts = dict(result_df.groupBy("models").count().collect())
    applied_blends = {
        subset: {
            **asdict(blend),
            "score": blend.score,
            "n_targets": target_counts[subset],
        }
        for subset, blend in blends.items()
        if subset in target_counts
    }
    submission_df = result_df.drop("models")
    shape = check_submission(
        submission_df, read_table(spark, data_dir, "submission_template")
    )
    with drafting(spark, resolve_output_dir(spark, output_dir, "blend")) as staging_dir:
        write_submission(submission_df, f"{staging_dir}/submission")
        summary = {
            "unavailable_models": unavailable,
            "blends": applied_blends,
            "submission_shape": shape,
        }
        write_json(spark, f"{staging_dir}/summary.json", summary)
    return result_df


def average_blend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each target as the simple average of the four models, clipped at 0. Requires no labels.

    A target's demand is null if any model has no prediction for it.
    """
    average = blending.Blend.average(MODEL_NAMES).column()
    return _read_test_predictions(spark, data_dir).select(
        "target_id", clip_lower(average).alias("demand")
    )


def blend_run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the run's ``summary.json`` and return what it records, one row per model."""
    output_path = resolve_output_dir(spark, output_dir, "blend")
    shape = read_table(spark, data_dir, "submission_template").count(), 2
    with drafting(spark, output_path) as staging_dir:
        model_metrics, blend = evaluate(
            materialize(_read_aligned_predictions(spark, data_dir)),
            MODEL_NAMES,
            staging_dir,
        )
        write_json(
            spark,
            f"{staging_dir}/summary.json",
            run_summary(model_metrics, blend, shape),
        )

    summary = read_json(spark, f"{output_path}/summary.json")
    run_metrics = (
        summary["final_r2"],
        summary["final_score"],
        summary["submission_shape"][0],
    )
    rows = [
        (
            name,
            *(metric_values[metric] for metric in METRICS),
            summary["ensemble_weights"][name],
            *run_metrics,
        )
        for name, metric_values in summary["models"].items()
    ]
    schema = """model_name string, mean_r2 double, std_r2 double, oof_r2 double, weight double,
        final_r2 double, final_score double, submission_rows bigint"""
    return create_small_df(spark, rows, schema)
