"""Label and frequency encoding: map each distinct string to a dense code (in code point order) and a row count."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    stack,
)

from slotcast.functions.categorical import KEY_SEPARATOR, cross_key
from slotcast.operators.groupings import Groupings
from slotcast.operators.lookup import Lookup, measure_lookup_sizes
from slotcast.sources.storage import (
    ChunkedTable,
    materialize,
    read_json,
    save_table,
    write_json,
)

ENTRIES_SCHEMA = "dictionary string, entry string, code bigint, n_rows bigint"


@dataclass(frozen=True)
class DictionaryEncoder:
    """Fitted encoding dictionaries, each for a single column or a cross of two columns.

    Crossed keys are ordered by their concatenated string, so ``10_Sunny`` precedes ``1_Sunny``. Nulls
    get no code of their own, but are written as a placeholder within a crossed key.
    """

    entries: DataFrame
    groupings: Groupings
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, groupings: Groupings) -> DictionaryEncoder:
        """Count and rank the entries of all dictionaries in one scan of ``df``."""
        stack_args = []
        for name, keys in groupings.items():
            stack_args += [
                lit(name),
                (
                    cross_key(*map(col, keys))
                    if len(keys) > 1
                    else col(keys[0]).cast("string")
                ),
            ]
        counts = (
            df.select(
                stack(lit(len(groupings)), *stack_args).alias("dictionary", "entry")
            )
            .dropna()
            .groupBy("dictionary", "entry")
            .agg(count("*").alias("n_rows"))
        )
        entries = materialize(
            ChunkedTable(df.sparkSession, [lambda: _assign_codes(counts)]),
            partition_by="dictionary",
        )
        return cls(
            entries,
            dict(groupings),
            measure_lookup_sizes(_expand_crossed_keys(entries), "dictionary"),
        )

    def lookup(self, name: str, value_columns: Mapping[str, str]) -> Lookup:
        """Return one dictionary as a lookup. ``value_columns`` maps output column names to ``code`` or ``n_rows``."""
        keys = tuple(self.groupings[name])
        entries = self.entries.filter(col("dictionary") == name)
        if len(keys) == 1:
            table = entries.select("entry", *value_columns.values())
        else:
            table = _expand_crossed_keys(entries).select(
                "first_part", "second_part", *value_columns.values()
            )
        return Lookup(
            table.toDF(*keys, *value_columns),
            keys,
            self.sizes.get(name, 0),
            spells_nulls=len(keys) > 1,
        )

    def save(self, path: str) -> None:
        """Write the entries and the metadata needed to rebuild their lookups."""
        save_table(self.entries, f"{path}/entries", partition_by="dictionary")
        metadata = {"groupings": self.groupings, "sizes": self.sizes}
        write_json(self.entries.sparkSession, f"{path}/layout.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DictionaryEncoder:
        """Load an encoder written by ``save``."""
        metadata = read_json(spark, f"{path}/layout.json")
        entries = spark.read.schema(ENTRIES_SCHEMA).parquet(f"{path}/entries")
        return cls(entries.select("dictionary", "entry", "code", "n_rows"), **metadata)


def _assign_codes(counts: DataFrame) -> DataFrame:
    """Assign dense codes in parallel: range-partition the entries, number each partition, then add its offset."""
    sorted_df = materialize(
        counts.repartitionByRange("dictionary", "entry")
        .sortWithinPartitions("dictionary", "entry")
        .withColumns(
            {
                "range_no": spark_partition_id(),
                "position": monotonically_increasing_id(),
            }
        )
    )
    ranges = sorted_df.groupBy("dictionary", "range_no").agg(
        count("*").alias("length"), F.min("position").alias("start")
    )
    n_preceding = F.sum("length").over(
        Window.partitionBy("dictionary").orderBy("range_no")
    ) - col("length")
    offsets = ranges.select(
        "dictionary", "range_no", (n_preceding - col("start")).alias("shift")
    )
    # Safe to broadcast at any data size: sorted data has fewer ranges than shuffle partitions plus dictionaries.
    return sorted_df.join(broadcast(offsets), ["dictionary", "range_no"]).select(
        "dictionary", "entry", (col("position") + col("shift")).alias("code"), "n_rows"
    )


def _expand_crossed_keys(entries: DataFrame) -> DataFrame:
    """Explode each crossed entry into every pair of values that concatenates to it (almost always one).

    Joining on the pair lets a dictionary share its shuffle with other tables that have the same two keys.
    """
    split_index = f"explode(sequence(1, greatest(size(split(entry, '{KEY_SEPARATOR}')) - 1, 1))) AS cut"
    first_part = f"substring_index(entry, '{KEY_SEPARATOR}', cut)"
    parts = (
        f"{first_part} AS first_part",
        f"substr(entry, length({first_part}) + 2) AS second_part",
    )
    return entries.selectExpr("*", split_index).selectExpr(
        "dictionary", *parts, "code", "n_rows"
    )
