"""Distribute this package's code to the Python workers on the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import slotcast
from slotcast.sources.storage import write_scratch_file

_ARCHIVE_NAME = "slotcast-modules.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship this package once per application, so executors can import it without installing it."""
    with _ship_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        package_dir = Path(slotcast.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(
            write_scratch_file(spark, _ARCHIVE_NAME, buffer.getvalue())
        )
