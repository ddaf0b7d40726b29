"""Group-mean baselines: cheap, deterministic forecasts that a trained model should outperform."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    try_divide,
    when,
)

from slotcast.features import recipe
from slotcast.functions.numeric import double, total
from slotcast.operators.folds import N_FOLDS
from slotcast.operators.groupings import (
    GROUP_KEYS,
    OVERALL,
    Groupings,
    build_grouping_lookup,
    stack_groupings,
)
from slotcast.operators.lookup import lookup_join, measure_lookup_sizes
from slotcast.operators.target import TargetStatistics
from slotcast.sources.storage import materialize

_LOCATION_HOUR_MEAN = {"prediction": recipe.TARGET_FEATURES["geo_hour_demand_mean"]}


@dataclass(frozen=True)
class LocationHourBaseline:
    """Predicts mean demand by location and hour, falling back to the location mean and then the global mean."""

    statistics: TargetStatistics

    @classmethod
    def fit(cls, train_df: DataFrame) -> LocationHourBaseline:
        """Fit on raw training readings."""
        return cls(
            TargetStatistics.fit_for(
                recipe.prepare_readings(train_df), recipe.GROUPINGS, _LOCATION_HOUR_MEAN
            )
        )

    def predict(self, readings: DataFrame) -> DataFrame:
        """Prepare raw readings and add ``prediction`` and ``basis``, the grouping used for the prediction."""
        prepared_df = recipe.prepare_readings(readings)
        fallback_chain = _LOCATION_HOUR_MEAN["prediction"].chain
        matched_groupings = [
            when(self.statistics.matched(name, "mean").isNotNull(), name)
            for name in fallback_chain
        ]
        columns = {
            **self.statistics.columns(_LOCATION_HOUR_MEAN),
            "basis": coalesce(*matched_groupings, lit(OVERALL)),
        }
        joined_df = lookup_join(
            prepared_df, self.statistics.lookups(_LOCATION_HOUR_MEAN)
        )
        return joined_df.withColumns(columns).select(*prepared_df.columns, *columns)


@dataclass(frozen=True)
class OutOfFoldMeans:
    """Mean demand per key with each fold held out in turn and over all folds, computed in a single aggregation."""

    table: DataFrame
    groupings: Groupings
    sizes: Mapping[str, int]
    overall: Sequence[float | None]

    @classmethod
    def fit(cls, labelled_df: DataFrame, groupings: Groupings) -> OutOfFoldMeans:
        """Fit on prepared readings that have a ``demand`` label and a ``fold``."""
        folds = range(N_FOLDS)
        demand_by_fold = [when(col("fold") == fold, col("demand")) for fold in folds]
        sums = [coalesce(F.sum(demand), lit(0.0)) for demand in demand_by_fold]
        counts = list(map(count, demand_by_fold))
        # Index ``N_FOLDS`` holds out a nonexistent fold, so it gives the mean over all folds.
        train_splits = [
            [fold for fold in folds if fold != held_out]
            for held_out in range(N_FOLDS + 1)
        ]
        means = [
            try_divide(total(sums[i] for i in split), total(counts[i] for i in split))
            for split in train_splits
        ]

        stacked_df = stack_groupings(
            labelled_df, {OVERALL: (), **groupings}, ["fold", "demand"]
        )
        means_df = materialize(
            stacked_df.groupBy(*GROUP_KEYS).agg(array(*means).alias("means"))
        )
        overall_rows = means_df.filter(col("grouping_name") == OVERALL).collect()
        sizes = measure_lookup_sizes(means_df, "grouping_name")
        return cls(
            means_df,
            groupings,
            sizes,
            overall_rows[0]["means"] if overall_rows else [None] * len(means),
        )

    def join(self, df: DataFrame) -> DataFrame:
        """Join the group means onto prepared readings. Required before using the other methods' column expressions."""
        lookups = [
            build_grouping_lookup(
                self.table,
                name,
                keys,
                {f"_{name}_means": "means"},
                self.sizes.get(name, 0),
            )
            for name, keys in self.groupings.items()
        ]
        return lookup_join(df, lookups)

    def out_of_fold(self, *fallback_chain: str) -> Column:
        """Return the out-of-fold mean from the first grouping that has one, falling back to the global mean."""
        return self._without(col("fold"), fallback_chain)

    def in_sample(self, *fallback_chain: str) -> Column:
        """Return the mean over all folds, including the row's own label."""
        return self._without(lit(N_FOLDS), fallback_chain)

    def fold_average(self, *fallback_chain: str) -> Column:
        """Average the per-fold predictions for rows without a fold, skipping fits that had no training labels."""
        predictions = [
            self._without(lit(fold), fallback_chain)
            for fold in range(N_FOLDS)
            if self.overall[fold] is not None
        ]
        return total(predictions) / len(predictions) if predictions else double(None)

    def _without(self, fold: Column, fallback_chain: Sequence[str]) -> Column:
        group_means = [get(f"_{name}_means", fold) for name in fallback_chain]
        return coalesce(*group_means, get(array(*map(double, self.overall)), fold))
