"""Checkpoints for multi-stage runs, used to resume an interrupted run and report each stage's row count."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from slotcast.sources.storage import (
    exists,
    compute_files_fingerprint,
    read_json,
    write_json,
)

log = logging.getLogger(__name__)


class ProgressTracker:
    """Records input file fingerprints and each completed stage's row count in ``<folder>/progress.json``.

    An existing checkpoint is reused only if ``resume`` is set and the inputs are unchanged. Otherwise it is reset
    immediately, before any stage is overwritten, so stale downstream output is never reused after an upstream rerun.
    """

    def __init__(
        self, spark: SparkSession, folder: str, input_paths: Sequence[str], resume: bool
    ):
        self._spark = spark
        self._path = f"{folder}/progress.json"
        self._inputs = [compute_files_fingerprint(spark, path) for path in input_paths]
        checkpoint = (
            read_json(spark, self._path) if resume and exists(spark, self._path) else {}
        )
        self.n_rows: dict[str, int] = (
            checkpoint["n_rows"] if checkpoint.get("inputs") == self._inputs else {}
        )
        self._write()

    def finish(self, stage: str, n_rows: int) -> None:
        """Mark a stage as complete once its output table is fully written."""
        log.info("Stage %s wrote %d rows", stage, n_rows)
        self.n_rows[stage] = n_rows
        self._write()

    def _write(self) -> None:
        write_json(
            self._spark, self._path, {"inputs": self._inputs, "n_rows": self.n_rows}
        )
