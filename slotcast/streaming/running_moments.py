"""Per-group demand statistics that stay exact as readings are inserted, updated and retracted."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from slotcast.operators.lookup import Lookup
from slotcast.operators.metrics import MOMENTS, pool_moments, compute_r2_by_key
from slotcast.sources.keyed_table import KeyedTable
from slotcast.sources.storage import materialize

_STATE_COLUMNS = (*MOMENTS, "sse")

# Below this fraction of the squared range, a variance obtained by subtraction has too few significant digits.
_VARIANCE_STABILITY_THRESHOLD = 1e-6


class RunningMoments:
    """Maintain two persisted tables: the current ``readings`` and a per-group ``summary`` of their demand.

    Each batch adds the moments of its readings to the affected groups and subtracts those of the
    readings it replaces. A group is recomputed from the readings only if the subtraction loses too
    much precision or, with ``exact_maximum``, may have removed its maximum. Each group tracks the
    partitions that contain its readings, so only those are scanned. ``metrics`` are expressions over
    ``MOMENTS`` and ``sse`` that are stored as additional summary columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        group_schema: str,
        metrics: Mapping[str, Column],
        exact_maximum: bool = False,
    ):
        self.keys = StructType.fromDDL(group_schema).names
        self._figures = dict(metrics)
        self._exact_maximum = exact_maximum
        reading_schema = f"row_id bigint, message_id bigint, {group_schema}, demand double, prediction double"
        stats_schema = ", ".join(
            f"{name} double" for name in (*_STATE_COLUMNS[1:], *metrics)
        )
        self.readings = KeyedTable(
            spark, f"{state_dir}/readings", reading_schema, ["row_id"]
        )
        summary_schema = (
            f"{group_schema}, n bigint, {stats_schema}, partitions array<int>"
        )
        self.summary = KeyedTable(
            spark, f"{state_dir}/summary", summary_schema, self.keys
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Upsert messages that are unique by ``row_id``. A null demand only retracts the previous value."""
        if "prediction" not in updates_df.columns:
            updates_df = updates_df.withColumn("prediction", lit(None).cast("double"))
        self.readings.upsert(
            updates_df.select(*self.readings.columns), newer_by="message_id"
        )
        self.summary.follow(self.readings, self._revised_groups)

    def read(self, count_col: str) -> DataFrame:
        """Return the keys, count and metrics of each group with at least one non-null demand."""
        groups = self.summary.read().filter(col("n") > 0)
        return groups.select(*self.keys, col("n").alias(count_col), *self._figures)

    def _describe(self, readings: DataFrame, *extra_keys: str) -> DataFrame:
        partitions = collect_set(self.readings.partition()).alias("partitions")
        return compute_r2_by_key(
            readings.dropna(subset="demand"), [*self.keys, *extra_keys], partitions
        ).drop("r2")

    def _revised_groups(self, readings: KeyedTable) -> DataFrame:
        if readings.version == 1:
            return self._describe(readings.read()).withColumns(self._figures)

        signed_cols = {name: col(name) * col("sign") for name in ("n", "spread", "sse")}
        changes = materialize(
            self._describe(readings.changes(), "sign")
            .withColumns(signed_cols)
            .drop("sign")
        )
        stored = self.summary.matching(changes.select(*self.keys).distinct()).filter(
            col("n") > 0
        )
        retracted_max = F.max(when(col("n") < 0, col("high"))).alias("withdrawn_high")
        partial_aggs = changes.unionByName(stored.select(*changes.columns))
        partitions = array_distinct(flatten(collect_list("partitions"))).alias(
            "partitions"
        )
        pooled = materialize(
            pool_moments(
                partial_aggs,
                self.keys,
                F.sum("sse").alias("sse"),
                partitions,
                retracted_max,
            )
        )

        needs_recompute = (
            col("spread")
            <= _VARIANCE_STABILITY_THRESHOLD
            * col("n")
            * (col("high") - col("low")) ** 2
        )
        if self._exact_maximum:
            needs_recompute |= col("withdrawn_high") == col("high")
        needs_recompute = isnotnull("withdrawn_high") & (col("n") > 0) & needs_recompute

        updated = pooled.filter(~needs_recompute).drop("withdrawn_high")
        to_recompute = pooled.filter(needs_recompute)
        if partition_ids := [
            row[0]
            for row in to_recompute.select(explode("partitions")).distinct().collect()
        ]:
            group_lookup = Lookup.of_stored(to_recompute.select(*self.keys), self.keys)
            updated = updated.unionByName(
                self._describe(readings.read(group_lookup, partition_ids))
            )
        return updated.withColumns(self._figures)
