"""Registry of the served model. Saved models are immutable, and switching models writes one small record atomically."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from slotcast.sources.storage import (
    find_latest_record_number,
    write_json_atomic,
    read_json,
    get_record_path,
)
