"""Target encoding: compute label statistics per key and join them back to the rows, with fallbacks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev, when
from pyspark.sql.types import StructType

from slotcast.functions.numeric import double
from slotcast.operators.groupings import (
    GROUP_KEYS,
    OVERALL,
    Groupings,
    build_grouping_lookup,
    stack_groupings,
)
from slotcast.operators.lookup import Lookup, lookup_join, measure_lookup_sizes
from slotcast.operators.projection import prevent_projection_fusion
from slotcast.operators.quantiles import approximate_quantile, exact_quantiles
from slotcast.sources.storage import (
    ChunkedTable,
    materialize,
    read_json,
    save_table,
    write_json,
)

STATISTIC_COLUMNS = {
    "count": "n_labels",
    "mean": "demand_mean",
    "median": "demand_median",
    "std": "demand_std",
}


@dataclass(frozen=True)
class TargetEncoding:
    """Specification of a target-encoded feature: one label statistic per key of a grouping.

    An undefined statistic falls back to the ``parent`` grouping, if set, and then to the global
    statistic; a count defaults to 0 instead. ``for_one_label`` overrides this for keys with
    exactly one label, whose standard deviation is undefined.
    """

    grouping: str
    statistic: str
    parent: str | None = None
    for_one_label: float | None = None

    @property
    def chain(self) -> tuple[str, ...]:
        """The groupings to look up, in fallback order, excluding the global one."""
        return (self.grouping, self.parent) if self.parent else (self.grouping,)


@dataclass(frozen=True)
class TargetStatistics:
    """Count, mean, median and sample standard deviation of the label, globally and per key of each grouping.

    ``within`` lists columns, such as the fold, for each value of which statistics are computed separately.
    If it is empty, ``priors`` holds the global statistics.
    """

    table: DataFrame
    groupings: Groupings
    sizes: Mapping[str, int]
    priors: Mapping[str, float | None]
    within: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        groupings: Groupings,
        *,
        label: str = "demand",
        medians: Collection[str] | None = None,
        within: Sequence[str] = (),
        exact: bool = True,
    ) -> TargetStatistics:
        """Compute statistics over the non-null labels of ``rows``; see ``describe_groups``."""
        compute_stats = partial(
            describe_groups,
            rows,
            groupings,
            label=label,
            medians=medians,
            within=within,
            exact=exact,
        )
        stats_table = ChunkedTable(rows.sparkSession, [compute_stats])
        return cls._of_stored(
            materialize(stats_table, partition_by="grouping_name"), groupings, within
        )

    @classmethod
    def _of_stored(
        cls, stats_df: DataFrame, groupings: Groupings, within: Sequence[str]
    ) -> TargetStatistics:
        overall_rows = (
            [] if within else stats_df.filter(col("grouping_name") == OVERALL).collect()
        )
        priors = {
            name: row[column]
            for row in overall_rows
            for name, column in STATISTIC_COLUMNS.items()
        }
        return cls(
            stats_df,
            dict(groupings),
            measure_lookup_sizes(stats_df, "grouping_name"),
            priors,
            tuple(within),
        )

    @classmethod
    def fit_for(
        cls,
        rows: DataFrame,
        groupings: Groupings,
        encodings: Mapping[str, TargetEncoding],
        **options,
    ) -> TargetStatistics:
        """Fit only the groupings and medians required by ``encodings``."""
        required_groupings = {
            name: groupings[name]
            for encoding in encodings.values()
            for name in encoding.chain
        }
        median_encodings = [
            encoding
            for encoding in encodings.values()
            if encoding.statistic == "median"
        ]
        medians = {
            name for encoding in median_encodings for name in (*encoding.chain, OVERALL)
        }
        return cls.fit(rows, required_groupings, medians=medians, **options)

    def at(self, column: str, value: object) -> TargetStatistics:
        """Return the statistics for a single value of a ``within`` column."""
        remaining_cols = [name for name in self.within if name != column]
        return self._of_stored(
            self.table.filter(col(column) == value).drop(column),
            self.groupings,
            remaining_cols,
        )

    def lookups(self, encodings: Mapping[str, TargetEncoding]) -> list[Lookup]:
        """Return the lookup tables, one per grouping, that must be joined before evaluating ``columns``."""
        required_cols: dict[str, dict[str, str]] = defaultdict(dict)
        for encoding in encodings.values():
            for name in (*encoding.chain, OVERALL) if self.within else encoding.chain:
                required_cols[name][
                    _statistic_column_name(name, encoding.statistic)
                ] = STATISTIC_COLUMNS[encoding.statistic]
            if encoding.for_one_label is not None:
                required_cols[encoding.grouping][
                    _statistic_column_name(encoding.grouping, "count")
                ] = "n_labels"
        return [
            build_grouping_lookup(
                self.table,
                name,
                self.groupings.get(name, ()),
                value_cols,
                self.sizes.get(name, 0),
                self.within,
            )
            for name, value_cols in required_cols.items()
        ]

    @staticmethod
    def matched(grouping: str, statistic: str) -> Column:
        """Return the statistic for the row's own key, without fallbacks. Requires ``lookups`` to be joined."""
        return col(_statistic_column_name(grouping, statistic))

    def columns(self, encodings: Mapping[str, TargetEncoding]) -> dict[str, Column]:
        """Return one expression per encoding, with fallbacks applied. Requires ``lookups`` to be joined."""
        defaults = {
            name: (
                self.matched(OVERALL, name)
                if self.within
                else double(self.priors.get(name))
            )
            for name in STATISTIC_COLUMNS
        }
        defaults["count"] = lit(0)
        columns = {}
        for output_col, encoding in encodings.items():
            candidates = [
                self.matched(name, encoding.statistic) for name in encoding.chain
            ]
            if encoding.for_one_label is not None:
                candidates.insert(
                    0,
                    when(
                        self.matched(encoding.grouping, "count") == 1,
                        encoding.for_one_label,
                    ),
                )
            columns[output_col] = coalesce(*candidates, defaults[encoding.statistic])
        return columns

    def encode(
        self, rows: DataFrame, encodings: Mapping[str, TargetEncoding]
    ) -> DataFrame:
        """Add one column per encoding to ``rows``."""
        joined_df = lookup_join(rows, self.lookups(encodings))
        return prevent_projection_fusion(
            joined_df.withColumns(self.columns(encodings)).select(
                *rows.columns, *encodings
            )
        )

    def save(self, path: str) -> None:
        """Write the statistics table and the metadata needed to load it."""
        save_table(self.table, f"{path}/statistics", partition_by="grouping_name")
        metadata = {
            "groupings": self.groupings,
            "sizes": self.sizes,
            "priors": self.priors,
            "within": self.within,
        }
        metadata["schema"] = self.table.schema.jsonValue()
        write_json(self.table.sparkSession, f"{path}/layout.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TargetStatistics:
        """Read statistics written by ``save``."""
        metadata = read_json(spark, f"{path}/layout.json")
        schema = StructType.fromJson(metadata.pop("schema"))
        return cls(
            spark.read.schema(schema)
            .parquet(f"{path}/statistics")
            .select(*schema.names),
            **metadata,
        )


def describe_groups(
    rows: DataFrame,
    groupings: Groupings,
    *,
    label: str = "demand",
    medians: Collection[str] | None = None,
    within: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Compute label statistics: one row per grouping and labelled key, plus one for the global grouping ``all``.

    Medians are far more expensive than means, so ``medians`` can restrict them to specific groupings, and
    ``exact=False`` approximates them in a single pass.
    """
    all_groupings = {OVERALL: (), **groupings}
    with_median = {
        name: keys
        for name, keys in all_groupings.items()
        if medians is None or name in medians
    }
    without_median = {
        name: keys for name, keys in all_groupings.items() if name not in with_median
    }
    labelled_df = rows.filter(col(label).isNotNull())
    keys = (*within, *GROUP_KEYS)
    moments = [
        count("*").alias("n_labels"),
        avg(label).alias("demand_mean"),
        stddev(label).alias("demand_std"),
    ]

    parts = []
    if with_median:
        stacked_df = stack_groupings(labelled_df, with_median, [*within, label])
        if exact:
            parts.append(
                exact_quantiles(
                    stacked_df, keys, label, {"demand_median": 0.5}, aggregates=moments
                )
            )
        else:
            parts.append(
                stacked_df.groupBy(*keys).agg(
                    *moments, approximate_quantile(label, 0.5).alias("demand_median")
                )
            )
    if without_median:
        stacked_df = stack_groupings(labelled_df, without_median, [*within, label])
        parts.append(
            stacked_df.groupBy(*keys).agg(*moments, double(None).alias("demand_median"))
        )
    stats_df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return stats_df.select(*keys, *STATISTIC_COLUMNS.values())


def _statistic_column_name(grouping: str, statistic: str) -> str:
    return f"_{grouping}_{statistic}"
