"""Raw CSV deliveries: a directory of train and test files, each with its own column order.

Spark's CSV reader applies one column order to all files, so files are read as splittable text and each
line is parsed against its own file's header. A large file may be delivered as part files, each starting
with the header, in a partition directory ``file_name=<name>``. In that case, every file in the delivery
must use this layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    url_decode,
    when,
)

from slotcast.functions.numeric import parse_decimal, parse_integer
from slotcast.operators.lookup import Lookup, lookup_join
from slotcast.sources.storage import (
    exists,
    compute_files_fingerprint,
    materialize,
    save_table,
)
from slotcast.sources.tables import READING_TYPES

# The CSV header name for each column, and the tokens that are parsed as null.
CSV_HEADERS = {
    "row_id": "Index",
    "geohash": "geohash",
    "day_no": "day",
    "clock": "timestamp",
    "demand": "demand",
    "road_type": "RoadType",
    "lanes": "NumberofLanes",
    "large_vehicles": "LargeVehicles",
    "landmarks": "Landmarks",
    "temperature": "Temperature",
    "weather": "Weather",
}
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

TRAIN_PREFIX = "train"
REJECTION_REASONS = ("empty", "too_long", "bad_id")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


@dataclass(frozen=True)
class Delivery:
    """The raw lines of a delivery's files, along with each file's header."""

    folder: str
    lines: DataFrame
    headers: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, csv_dir: str) -> Delivery:
        """Read the files in ``csv_dir`` as text and extract their headers."""
        _require_folder(spark, csv_dir)
        text_df = spark.read.text(csv_dir)
        path = col("_metadata.file_path").alias("path")
        line = col("value").alias("line_text")
        decoded_name = url_decode(
            replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        )
        file_name = (
            col("file_name").cast("string")
            if "file_name" in text_df.columns
            else decoded_name
        ).alias("file_name")

        # A single task reads a file's first split in order, so the header has the lowest position in that split.
        first_splits_df = text_df.filter(col("_metadata.file_block_start") == 0)
        numbered_df = first_splits_df.select(
            path, file_name, line, monotonically_increasing_id().alias("position")
        )
        headers = numbered_df.groupBy("path", "file_name").agg(
            min_by("line_text", "position").alias("line_text")
        )
        return cls(csv_dir, text_df.select(path, line), materialize(headers))

    def readings(self) -> DataFrame:
        """Return one typed row per accepted line, with ``file_name`` and ``is_train``.

        Absent fields, missing-value tokens and unparseable values become null. Demand is always null for test files.
        """
        is_train_values = {
            row[0] for row in self.headers.select(_is_train_file()).distinct().collect()
        }
        for is_train, split in ((True, "train"), (False, "test")):
            if is_train not in is_train_values:
                raise FileNotFoundError(
                    f"No {split} file in {self.folder}: {TRAIN_PREFIX}* are train files, all others test files."
                )

        parsed_cols = {column: _parse_field(column) for column in CSV_HEADERS}
        parsed_cols["demand"] = when(_is_train_file(), parsed_cols["demand"])
        accepted_df = self._classify(self.lines).filter(col("reason").isNull())
        return accepted_df.withColumns(parsed_cols).select(
            "file_name", _is_train_file().cast("int").alias("is_train"), *parsed_cols
        )

    def validate(self, quarantine_path: str) -> DataFrame:
        """Count each file's lines by validation outcome, and write the rejected lines to ``quarantine_path``.

        The quarantine table has one row per file and distinct rejected line, with its reason and ``n_copies``.
        """
        # Headers are read and rejected like any other line; adding them again with sign -1 cancels them out.
        signed_df = self.lines.withColumn("sign", lit(1)).union(
            self.headers.select("path", "line_text", lit(-1))
        )
        reason = col("reason")
        is_accepted = col("reason").isNull()
        is_short = is_accepted & (size("fields") < col("width"))
        outcomes_df = materialize(
            self._classify(signed_df)
            .groupBy(
                "file_name",
                "reason",
                when(is_accepted, col("row_id")).alias("row_id"),
                when(~is_accepted, col("line_text")).alias("line_text"),
            )
            .agg(F.sum("sign").alias("n_copies"), count_if(is_short).alias("n_short"))
        )
        rejected_df = outcomes_df.filter(~is_accepted & (col("n_copies") > 0))
        save_table(
            rejected_df.select("file_name", "reason", "line_text", "n_copies"),
            quarantine_path,
        )

        def count_lines(condition: Column) -> Column:
            return F.sum(when(condition, col("n_copies")).otherwise(0))

        counts_df = outcomes_df.groupBy("file_name").agg(
            F.sum("n_copies").alias("n_lines"),
            *(
                count_lines(reason == name).alias(f"n_{name}")
                for name in REJECTION_REASONS
            ),
            count_lines(is_accepted).alias("n_accepted"),
            F.sum("n_short").alias("n_short"),
            (count_lines(is_accepted) - count("row_id")).alias("n_repeated_ids"),
        )
        return counts_df.join(self._missing_columns(), "file_name")

    def _layouts(self) -> DataFrame:
        """Return each file's field count and the index of each column as ``<column>_at`` (-1 if absent)."""
        header_names_df = self.headers.withColumn(
            "names", transform(_split_fields(col("line_text")), _unquote)
        )
        index_cols = [
            (array_position("names", header) - 1).cast("int").alias(f"{column}_at")
            for column, header in CSV_HEADERS.items()
        ]
        return header_names_df.select(
            "path", "file_name", size("names").alias("width"), *index_cols
        )

    def _classify(self, lines: DataFrame) -> DataFrame:
        """Add each line's file layout, ``fields``, ``row_id`` and rejection ``reason`` (null if accepted)."""
        # Wrap the split in explode() so it runs once per line instead of again in every pushed-down filter.
        fields_df = lines.withColumn(
            "fields", explode(array(_split_fields(col("line_text"))))
        )
        joined_df = lookup_join(
            fields_df, [Lookup.of_stored(self._layouts(), ["path"])]
        )
        reason = (
            when(col("line_text") == "", "empty")
            .when(size("fields") > col("width"), "too_long")
            .when(col("row_id").isNull(), "bad_id")
        )
        return joined_df.withColumn("row_id", _parse_field("row_id")).withColumn(
            "reason", reason
        )

    def _missing_columns(self) -> DataFrame:
        is_missing = {column: F.min(f"{column}_at") < 0 for column in CSV_HEADERS}
        is_missing["demand"] &= _is_train_file()
        missing_headers = [
            when(is_missing[column], header) for column, header in CSV_HEADERS.items()
        ]
        return (
            self._layouts()
            .groupBy("file_name")
            .agg(concat_ws(",", *missing_headers).alias("missing_columns"))
        )


def compute_delivery_fingerprint(spark: SparkSession, csv_dir: str) -> str:
    """Return a fingerprint that changes when a file is added, removed or rewritten. Only file metadata is read."""
    _require_folder(spark, csv_dir)
    return compute_files_fingerprint(spark, csv_dir)


def _require_folder(spark: SparkSession, csv_dir: str) -> None:
    if not exists(spark, csv_dir):
        raise FileNotFoundError(f"The delivery folder {csv_dir} does not exist.")


def _is_train_file() -> Column:
    return col("file_name").startswith(TRAIN_PREFIX)


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. An unclosed quote extends to the end of the line."""
    field_pattern = lit(rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*)')
    quote_aware_split = regexp_extract_all(concat(lit(","), line), field_pattern, 1)
    return when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _parse_field(column: str) -> Column:
    raw_value = _unquote(get("fields", col(f"{column}_at")))
    data_type = READING_TYPES[column]
    if data_type == "string":
        return when(~raw_value.isin(*MISSING_TOKENS), raw_value)
    return (
        parse_decimal(raw_value)
        if data_type == "double"
        else parse_integer(raw_value, data_type)
    )
