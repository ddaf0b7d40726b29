"""Command-line interface: ``python -m slotcast COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from slotcast.features.model import FeatureModel
from slotcast.features.tables import FILE_FORMATS, FeatureTables
from slotcast.models.forecaster import Forecaster
from slotcast.models.learners import (
    FULL_BUDGET,
    MODEL_NAMES,
    TreeBudget,
    select_learners,
)
from slotcast.models.registry import ModelRegistry
from slotcast.plans import (
    baselines,
    encoding,
    ensembling,
    exploration,
    feature_extraction,
    imputation,
    ingestion,
    maintenance,
    serving,
    training,
    validation,
)
from slotcast.session import build_session
from slotcast.sources.delivery import Delivery
from slotcast.sources.storage import materialize, save_table, scratch_scope
from slotcast.sources.tables import READING_SCHEMA, read_readings
from slotcast.streaming import jobs as stream_jobs
from slotcast.streaming.feed import Pace

_JOB_MODULES = (
    imputation,
    feature_extraction,
    encoding,
    baselines,
    training,
    validation,
    serving,
    ensembling,
    exploration,
    maintenance,
    stream_jobs,
)


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that read from a directory of input tables, keyed by name."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, job in vars(module).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(job).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    jobs[name] = job
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a one-line error message on missing or invalid input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in table_jobs().items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)
    spark = build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        with scratch_scope(spark):
            options.run(spark, options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"slotcast: {error}\n")


def _load_readings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.data:
        return read_readings(spark, options.data)
    return materialize(Delivery.open(spark, options.csv).readings().drop("file_name"))


def _get_tree_budget(options: argparse.Namespace) -> TreeBudget:
    return TreeBudget(options.boosting_trees, options.forest_trees)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    report = ingestion.validate_delivery(spark, options.csv, options.out)
    save_table(report, f"{options.out}/report").orderBy("file_name").show(
        truncate=False
    )


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    readings = _load_readings(spark, options)
    model = FeatureModel.fit(readings, exact=not options.approximate_medians)
    if options.observed_weather:
        model = model.with_observed_weather()
    FeatureTables.build(readings, options.out, model=model, file_format=options.format)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.feature_files and options.leak_free:
        raise ValueError(
            "Only the target encodings of stage one's own tables can be refitted per fold."
        )
    if options.feature_files:
        tables = FeatureTables.read_csv(spark, *options.feature_files)
    else:
        tables = FeatureTables.read(spark, options.features)
    training.train_and_submit(
        tables,
        options.out,
        select_learners(options.models, _get_tree_budget(options)),
        options.leak_free,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    ingestion.delivery_to_submission(
        spark,
        options.csv,
        options.out,
        _get_tree_budget(options),
        options.models,
        options.leak_free,
    )


def _fit(spark: SparkSession, options: argparse.Namespace) -> None:
    if Forecaster.is_saved(spark, options.out):
        raise FileExistsError(f"{options.out} already holds a model.")
    learners = select_learners(options.models, _get_tree_budget(options))
    Forecaster.fit(_load_readings(spark, options), learners).save(spark, options.out)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    forecaster = Forecaster.load(
        spark, options.model or ModelRegistry(spark, options.served).served_folder()
    )
    readings = spark.read.schema(READING_SCHEMA).parquet(options.readings)
    save_table(forecaster.predict(readings, ["row_id"]), f"{options.out}/forecasts")


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = table_jobs()[options.name]
    pace = Pace(options.files_per_batch, options.every)
    optional_kwargs = {
        "output_dir": options.out,
        "budget": _get_tree_budget(options),
        "pace": pace,
    }
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    save_table(
        job(spark, options.data, **job_kwargs), f"{options.out}/{options.name}"
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slotcast", description="Forecast demand per map cell and time slot."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        subparser.add_argument("--out", required=True, help="folder to write to")
        subparser.add_argument(
            "--master", help="Spark master, if not started by spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        return subparser

    def add_csv_arg(subparser, required: bool = True) -> None:
        subparser.add_argument(
            "--csv", required=required, help="folder of raw train* and test CSV files"
        )

    def add_data_arg(subparser, required: bool = True) -> None:
        subparser.add_argument(
            "--data", required=required, help="folder of the input tables"
        )

    def add_input_args(subparser) -> None:
        input_group = subparser.add_mutually_exclusive_group(required=True)
        add_data_arg(input_group, required=False)
        add_csv_arg(input_group, required=False)

    def add_budget_args(subparser) -> None:
        subparser.add_argument(
            "--boosting-trees",
            type=int,
            default=FULL_BUDGET.boosting,
            help="default: %(default)s",
        )
        subparser.add_argument(
            "--forest-trees",
            type=int,
            default=FULL_BUDGET.forest,
            help="default: %(default)s",
        )

    def add_model_args(subparser) -> None:
        subparser.add_argument(
            "--models",
            nargs="+",
            choices=MODEL_NAMES,
            default=MODEL_NAMES,
            help="default: all four",
        )
        add_budget_args(subparser)

    def add_leak_free_arg(subparser) -> None:
        subparser.add_argument(
            "--leak-free",
            action="store_true",
            help="refit the target encodings inside each fold",
        )

    add_command(
        "validate",
        _validate,
        "Check a CSV delivery and set rejected lines aside.",
        add_csv_arg,
    )
    features_parser = add_command(
        "features",
        _features,
        "Stage one: write the train and test feature tables.",
        add_input_args,
    )
    features_parser.add_argument(
        "--format", choices=FILE_FORMATS, default=FILE_FORMATS[0]
    )
    features_parser.add_argument(
        "--approximate-medians",
        action="store_true",
        help="estimate medians in one pass",
    )
    features_parser.add_argument(
        "--observed-weather",
        action="store_true",
        help="flag every weather value in the data",
    )
    train_parser = add_command(
        "train",
        _train,
        "Stage two: cross-validate, blend and write the submission.",
        add_model_args,
        add_leak_free_arg,
    )
    features_group = train_parser.add_mutually_exclusive_group(required=True)
    features_group.add_argument("--features", help="folder written by stage one")
    features_group.add_argument(
        "--feature-files",
        nargs=2,
        metavar=("TRAIN", "TEST"),
        help="feature CSV files made elsewhere",
    )
    add_command(
        "run",
        _run,
        "Both stages from raw CSV files; restarts from saved features.",
        add_csv_arg,
        add_model_args,
        add_leak_free_arg,
    )
    add_command(
        "fit",
        _fit,
        "Train a model and save it for later forecasts.",
        add_input_args,
        add_model_args,
    )
    predict_parser = add_command(
        "predict", _predict, "Forecast readings with a saved model."
    )
    model_group = predict_parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model", help="folder written by fit")
    model_group.add_argument(
        "--served", help="the folder 'serving' of the job retrain_and_promote"
    )
    predict_parser.add_argument(
        "--readings", required=True, help="Parquet table of readings"
    )
    job_parser = add_command(
        "job",
        _job,
        "Run one of the jobs and save its result.",
        add_data_arg,
        add_budget_args,
    )
    job_parser.add_argument(
        "name", choices=table_jobs(), metavar="NAME", help="see the jobs command"
    )
    job_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=Pace.files_per_batch,
        help="for streaming jobs",
    )
    job_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a streaming job running, such as '1 minute'",
    )
    subparsers.add_parser("jobs", help="List the jobs.")
    return parser
