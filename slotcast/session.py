"""SparkSession setup, shuffle file cleanup and concurrent job submission."""

from __future__ import annotations

import contextvars
import gc
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# A job runs hundreds of short queries. These settings reduce the planning and codegen overhead of each one.
_PLANNING_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("slotcast").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=_PLANNING_SETTINGS | (settings or {})).getOrCreate()


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver, since Spark only deletes finished shuffles' files after a GC."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes within this context. Intended for one-off queries."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    if previous_value == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], T]], width: int = 8
) -> list[T]:
    """Run ``tasks``, at most ``width`` at a time, and return their results in order.

    A Spark job's stragglers leave executors idle; submitting independent jobs concurrently keeps them busy.
    """
    # Wrap each task separately so every thread gets its own copy of the job group and other local properties.
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    pool = ThreadPoolExecutor(max_workers=width)
    try:
        futures = [
            pool.submit(contextvars.copy_context().run, task) for task in wrapped_tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
