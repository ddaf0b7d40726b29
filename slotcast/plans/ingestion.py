"""Jobs that ingest a directory of raw CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotcast.features.tables import FeatureTables, read_manifest_source
from slotcast.models.learners import (
    FULL_BUDGET,
    MODEL_NAMES,
    TreeBudget,
    select_learners,
)
from slotcast.plans.training import train_and_submit
from slotcast.sources.delivery import Delivery, compute_delivery_fingerprint
from slotcast.sources.storage import resolve_output_dir, save_table

log = logging.getLogger(__name__)


def read_delivery(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the train and test files by header into one typed table with an ``is_train`` flag, saved as ``readings``."""
    readings = Delivery.open(spark, csv_dir).readings()
    return save_table(
        readings, f"{resolve_output_dir(spark, output_dir, 'delivery')}/readings"
    )


def validate_delivery(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing columns, malformed lines and duplicate IDs per file, and write rejected lines to ``quarantine``."""
    return Delivery.open(spark, csv_dir).validate(
        f"{resolve_output_dir(spark, output_dir, 'delivery')}/quarantine"
    )


def delivery_to_submission(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    budget: TreeBudget = FULL_BUDGET,
    models: Sequence[str] = MODEL_NAMES,
    leak_free: bool = False,
) -> DataFrame:
    """Run feature extraction and training, and return the saved submission: one forecast per accepted test line.

    A rerun skips feature extraction if ``output_dir`` holds complete feature tables built from the same,
    unchanged files.
    """
    run_dir = resolve_output_dir(spark, output_dir, "run")
    learners = select_learners(models, budget)
    fingerprint = compute_delivery_fingerprint(spark, csv_dir)
    if read_manifest_source(spark, f"{run_dir}/features") == fingerprint:
        log.info("Restarting from the feature tables in %s/features", run_dir)
    else:
        readings = read_delivery(spark, csv_dir, run_dir).drop("file_name")
        FeatureTables.build(readings, f"{run_dir}/features", source=fingerprint)
    return train_and_submit(
        FeatureTables.read(spark, f"{run_dir}/features"), run_dir, learners, leak_free
    )[1]
