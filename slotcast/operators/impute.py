"""Missing value imputation: modes for categorical columns, hierarchical group medians for numeric ones."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from slotcast.functions.numeric import double
from slotcast.operators.lookup import Lookup, lookup_join
from slotcast.operators.quantiles import (
    approximate_quantile,
    exact_quantiles,
    choose_max_group_rows,
)
from slotcast.session import concurrently
from slotcast.sources.storage import materialize, read_json, save_table, write_json


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, omitting all-null columns. Ties go to the smallest value by code point."""
    if not columns:
        return {}
    counts = (
        df.unpivot([], list(columns), "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
    )
    modes = counts.groupBy("name").agg(F.min(struct(-col("count"), "value"))["value"])
    return {name: value for name, value in modes.collect()}


def compute_group_modes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mode per key in one scan, or null if it has none. Ties go to the smallest value."""
    counts = df.groupingSets(
        [[key, column] for column in columns], key, *columns
    ).count()
    mode_structs = [
        F.min(when(isnotnull(column), struct(-col("count"), column)))
        for column in columns
    ]
    return counts.groupBy(key).agg(
        *(
            mode[column].alias(column)
            for mode, column in zip(mode_structs, columns, strict=True)
        )
    )


def fill_modes(df: DataFrame, modes: Mapping[str, str]) -> DataFrame:
    """Replace nulls with the fitted modes."""
    return df.fillna(dict(modes)) if modes else df


@dataclass(frozen=True)
class HierarchicalMedianImputer:
    """Impute one column with group medians over progressively coarser keys, falling back to the global median.

    Each level drops the first key of the previous level, and its medians include the values imputed by
    earlier levels. A row is excluded from any level in which it has a null key.
    """

    column: str
    levels: Sequence[Lookup]
    overall: float | None

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, keys: Sequence[str]
    ) -> HierarchicalMedianImputer:
        """Fit exact medians of a column whose values are finite or null.

        Rows are never imputed during fitting. All nulls in a group get the same value, so they pass to the
        next level as one weighted value, and the coarser levels operate on counts per distinct value.
        """
        value = col(column)
        n_missing = F.sum(when(value.isNull(), col("_times"))).alias("_gaps")
        weighted_df = df.select(*keys, column, lit(1).cast("bigint").alias("_times"))
        compute_medians = partial(
            exact_quantiles, value=column, quantiles={"_median": 0.5}, weight="_times"
        )
        max_group_rows = choose_max_group_rows(weighted_df, column)
        lookup_builders = []
        for level_no, level_keys in _get_fallback_levels(keys):
            groups = compute_medians(
                weighted_df,
                level_keys,
                aggregates=[n_missing],
                max_group_rows=max_group_rows,
            )
            keys_not_null = reduce(operator.and_, map(isnotnull, level_keys))
            groups = materialize(
                groups.withColumn("_median", when(keys_not_null, col("_median")))
            )
            lookup_builders.append(
                partial(
                    Lookup.of_stored,
                    _select_level_medians(groups, level_no, level_keys),
                    level_keys,
                )
            )

            parent_keys = level_keys[1:]
            non_null_df = weighted_df.filter(value.isNotNull()).select(
                *parent_keys, column, "_times"
            )
            imputed_df = groups.filter(col("_gaps") > 0).select(
                *parent_keys, "_median", "_gaps"
            )
            weighted_df = (
                non_null_df.union(imputed_df)
                .groupBy(*parent_keys, column)
                .agg(F.sum("_times").alias("_times"))
            )
            if level_no == 1:
                weighted_df = materialize(weighted_df)
                max_group_rows = choose_max_group_rows(weighted_df, column)
        overall_df = compute_medians(weighted_df, [], max_group_rows=max_group_rows)
        *levels, overall = concurrently(
            df.sparkSession, [*lookup_builders, overall_df.first]
        )
        return cls(column, levels, overall["_median"])

    @classmethod
    def fit_approximate(
        cls, df: DataFrame, column: str, keys: Sequence[str]
    ) -> HierarchicalMedianImputer:
        """Fit approximate medians in bounded memory, with one pass per level."""
        df = df.select(*keys, column)
        median = approximate_quantile(column, 0.5).alias("_median")
        levels = []
        for level_no, level_keys in _get_fallback_levels(keys):
            groups = cls(column, levels, None).fill(df).groupBy(*level_keys).agg(median)
            levels.append(
                Lookup.of(
                    _select_level_medians(groups, level_no, level_keys), level_keys
                )
            )
        return cls(
            column, levels, cls(column, levels, None).fill(df).agg(median).first()[0]
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls from the first level that has a median for the row's key, and add ``fill_level``.

        ``fill_level`` is 0 for non-null inputs and null if no level matches. Only rows with a missing value are joined.
        """
        value = col(self.column)
        non_null_df = df.filter(value.isNotNull()).withColumn("fill_level", lit(0))
        medians = [
            col(f"_median_{level_no}") for level_no in range(1, len(self.levels) + 1)
        ] + [double(self.overall)]
        fill_level = coalesce(
            *(
                when(median.isNotNull(), level_no)
                for level_no, median in enumerate(medians, 1)
            )
        )
        missing_df = lookup_join(df.filter(value.isNull()), self.levels, costly=True)
        imputed_df = missing_df.withColumns(
            {self.column: coalesce(*medians), "fill_level": fill_level}
        )
        return non_null_df.union(imputed_df.select(*non_null_df.columns))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one table per level, plus metadata that includes the global median."""
        for level_no, level in enumerate(self.levels, 1):
            save_table(level.table, f"{path}/level_{level_no}")
        levels = [
            {"keys": level.keys, "n_bytes": level.n_bytes} for level in self.levels
        ]
        write_json(
            spark,
            f"{path}/layout.json",
            {"column": self.column, "levels": levels, "overall": self.overall},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HierarchicalMedianImputer:
        """Load an imputer written by ``save``."""
        metadata = read_json(spark, f"{path}/layout.json")
        levels = [
            Lookup(
                spark.read.parquet(f"{path}/level_{level_no}"),
                tuple(level["keys"]),
                level["n_bytes"],
            )
            for level_no, level in enumerate(metadata["levels"], 1)
        ]
        return cls(metadata["column"], levels, metadata["overall"])


def _get_fallback_levels(keys: Sequence[str]) -> list[tuple[int, tuple[str, ...]]]:
    return [(start + 1, tuple(keys[start:])) for start in range(len(keys))]


def _select_level_medians(
    groups: DataFrame, level_no: int, keys: Sequence[str]
) -> DataFrame:
    return groups.select(*keys, col("_median").alias(f"_median_{level_no}")).dropna()
