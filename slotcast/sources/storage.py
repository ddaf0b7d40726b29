"""Shared file system utilities for intermediate tables, output directories and small metadata files.

Paths are resolved through the Hadoop FileSystem API, so they may point to HDFS or an object store.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from slotcast.session import short_lived_shuffles

log = logging.getLogger(__name__)

SHARED_FOLDER_VARIABLE = "SLOTCAST_SHARED_DIR"

_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Where that is unset, it is ``$SLOTCAST_SHARED_DIR`` or else a folder in the session's warehouse.
    """
    sc = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or os.environ.get(SHARED_FOLDER_VARIABLE)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_slotcast"
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/slotcast-{label}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared directory."""
    folder = (
        str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, label)
    )
    log.info("Output folder for %s: %s", label, folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a temporary shared path, deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    folder = new_shared_path(spark, "scratch")
    scoped_paths = _scoped_tables.get()
    if scoped_paths is not None:
        scoped_paths.append(folder)
        return folder
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/content"


@dataclass(frozen=True)
class ChunkedTable:
    """A lazy table defined by one or more functions that each build one chunk.

    Chunks are written sequentially. Each chunk's scratch tables and shuffle files are deleted before the next starts.
    """

    spark: SparkSession
    parts: Sequence[Callable[[], DataFrame]]

    def transform(self, func: Callable[..., DataFrame], *args: object) -> ChunkedTable:
        """Apply ``func`` to each chunk, like ``DataFrame.transform``. It must process each row independently."""
        return replace(
            self,
            parts=[
                lambda build_chunk=build_chunk: func(build_chunk(), *args)
                for build_chunk in self.parts
            ],
        )


def materialize(
    rows: DataFrame | ChunkedTable, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a ``new_scratch_path`` and read it back. This truncates lineage and survives executor loss."""
    return _write_scratch(rows, partition_by)[1]


def _write_scratch(
    rows: DataFrame | ChunkedTable, partition_by: str | None = None
) -> tuple[str, DataFrame]:
    if not isinstance(rows, ChunkedTable):
        path = new_scratch_path(rows.sparkSession)
        rows.write.parquet(path, partitionBy=partition_by)
        return path, _read_back(rows, path, partition_by)
    path = new_scratch_path(rows.spark)
    for build_chunk in rows.parts:
        with scratch_scope(rows.spark), short_lived_shuffles(rows.spark):
            chunk_df = build_chunk()
            chunk_df.write.parquet(
                path, mode="append", partitionBy=partition_by, compression="zstd"
            )
    return path, _read_back(chunk_df, path, partition_by)


@contextmanager
def task_per_file(table: DataFrame) -> Iterator[None]:
    """Prevent Spark from packing multiple files of a stored table into one task within this context.

    Spark packs files by on-disk size, which can put many millions of well-compressed rows in one partition.
    """
    spark = table.sparkSession
    previous_open_cost = spark.conf.get(_OPEN_COST_SETTING)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if (
        previous_open_cost == max_partition_bytes
        or len(table.inputFiles()) <= spark.sparkContext.defaultParallelism
    ):
        yield
        return
    spark.conf.set(_OPEN_COST_SETTING, max_partition_bytes)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_COST_SETTING, previous_open_cost)


class IterativeScratchTable:
    """A scratch table that is recomputed from its previous version on each iteration. Only the latest is retained."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, rows: DataFrame | ChunkedTable) -> DataFrame:
        """Materialize ``rows``, then delete the table returned by the previous call."""
        path, stored_df = _write_scratch(rows)
        self.drop(stored_df.sparkSession)
        self._path = path
        return stored_df

    def drop(self, spark: SparkSession) -> None:
        """Delete the table returned by the last call to ``store``."""
        if self._path:
            fs, hadoop_path = _resolve_path(spark, self._path)
            fs.delete(hadoop_path, True)
            self._path = None


def _read_back(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch paths created within this context and delete them on exit."""
    scoped_paths: list[str] = []
    token = _scoped_tables.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = _resolve_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def drafting(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory. On success, commit its entries to ``folder``, replacing any with the same name.

    If the block fails, ``folder`` is left unchanged. All replaced entries are moved to ``_replaced`` before any
    new entry is moved in, so outputs from two runs are never mixed. JSON metadata files describe the other
    entries, so they are committed last.
    """
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    staging_dir = f"{folder}/_draft-{run_id}"
    try:
        yield staging_dir
        entry_names = sorted(
            list_entry_names(spark, staging_dir),
            key=lambda name: name.endswith(".json"),
        )
        for name in reversed(entry_names):
            if exists(spark, f"{folder}/{name}"):
                _move(spark, f"{folder}/{name}", f"{folder}/_replaced/{name}-{run_id}")
        for name in entry_names:
            _move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    finally:
        fs, hadoop_path = _resolve_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_path(spark, target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(_resolve_path(spark, source)[1], target_path)
    ):
        raise OSError(f"{source} could not be moved to {target}.")


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet via a staging directory, replace any existing table at ``path``, and read it back."""
    hadoop_path = _resolve_path(rows.sparkSession, path)[1]
    with drafting(rows.sparkSession, hadoop_path.getParent().toString()) as staging_dir:
        rows.write.parquet(
            f"{staging_dir}/{hadoop_path.getName()}", partitionBy=partition_by
        )
    return _read_back(rows, path, partition_by)


def compute_files_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the paths, sizes and modification times of the files at ``path``, for change detection."""
    files_df = spark.read.format("binaryFile").load(path)
    n_files, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a single JSON document."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist.")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to the shared directory and return its URI. It is deleted when the application exits."""
    fs, scratch_dir = _resolve_path(spark, new_shared_path(spark, "scratch"))
    path = f"{scratch_dir.toString()}/{name}"
    write_bytes(spark, path, content)
    fs.deleteOnExit(scratch_dir)
    return path


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON document as a single file, overwriting any existing one."""
    write_bytes(spark, path, (json.dumps(document, indent=2) + "\n").encode())


def write_json_atomic(spark: SparkSession, path: str, document: dict) -> None:
    """Write a new JSON document atomically by renaming a temporary file. Fails if ``path`` already exists."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, document)
    fs, target_path = _resolve_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"Another writer has already published {path}.")


def get_record_path(folder: str, record_number: int) -> str:
    """Return the path of a JSON record in a log whose records are numbered consecutively from 1."""
    return f"{folder}/{record_number:010d}.json"


def find_latest_record_number(spark: SparkSession, folder: str) -> int:
    """Return the log's latest record number, or 0 if empty. Uses exponential search to avoid listing the directory."""

    def is_missing(record_number: int) -> bool:
        return not exists(spark, get_record_path(folder, record_number))

    upper_bound = next(2**exponent for exponent in count() if is_missing(2**exponent))
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
