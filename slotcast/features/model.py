"""Feature engineering state that is fitted once and can then be applied to any readings."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev

from slotcast.features import recipe
from slotcast.functions.categorical import MISSING_KEY, equality_flag
from slotcast.functions.numeric import range_scale, standard_scale
from slotcast.functions.road import road_type_lanes
from slotcast.operators.dictionaries import DictionaryEncoder
from slotcast.operators.impute import HierarchicalMedianImputer, fill_modes, fit_modes
from slotcast.operators.lookup import Lookup, broadcast_budget, lookup_join
from slotcast.operators.projection import prevent_projection_fusion
from slotcast.operators.skew import repartition_with_salt
from slotcast.operators.target import TargetEncoding, TargetStatistics
from slotcast.session import concurrently, short_lived_shuffles
from slotcast.sources.storage import (
    ChunkedTable,
    IterativeScratchTable,
    read_json,
    scratch_scope,
    task_per_file,
    write_json,
)
from slotcast.sources.tables import spread

PART_ROWS_CONFIG_KEY = "spark.slotcast.partRowsPerCore"
DEFAULT_PART_ROWS = 1_000_000

# Each chunk scans all readings and plans its own joins. With more chunks, the output dominates peak disk usage anyway.
MAX_PARTS = 4

_TEMPERATURE_FEATURES = set(recipe.FEATURE_FAMILIES["temperature"])
_WEATHER_FEATURES = set(recipe.FEATURE_FAMILIES["weather"])


@dataclass(frozen=True)
class FeatureModel:
    """Fitted imputers, scaling statistics, dictionary encodings and target statistics for a list of features.

    Only the components those features need are fitted. At transform time, an unseen key gets a null
    code, frequency 0 and its target encoding's fallback. ``weather_flags`` maps any flag columns learned
    from the data to their weather values. ``cells`` is the SQL predicate selecting the geohash cells covered
    by a per-chunk model from ``in_parts``.
    """

    features: tuple[str, ...]
    modes: Mapping[str, str]
    scales: Mapping[str, float | None]
    cascade: HierarchicalMedianImputer | None
    dictionaries: DictionaryEncoder | None
    statistics: TargetStatistics | None
    weather_flags: Mapping[str, str] = field(default_factory=dict)
    cells: str | None = None

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        features: Sequence[str] = recipe.FEATURES,
        exact: bool = True,
    ) -> FeatureModel:
        """Fit on raw readings: imputers, scaling and dictionaries on all rows, target statistics on labelled rows.

        A row's own label leaks into its target encodings, so scores measured on those rows are optimistic.
        ``exact=False`` approximates each median in a single pass.
        """
        unknown = sorted(set(features) - set(recipe.FEATURES))
        if unknown:
            raise ValueError(f"Unknown features: {', '.join(unknown)}")
        scratch_table = IterativeScratchTable()
        try:
            with short_lived_shuffles(readings.sparkSession):
                return cls._fit(readings, features, exact, scratch_table.store)
        finally:
            scratch_table.drop(readings.sparkSession)

    @classmethod
    def _fit(
        cls,
        readings: DataFrame,
        features: Sequence[str],
        exact: bool,
        store: Callable[[DataFrame], DataFrame],
    ) -> FeatureModel:
        dictionary_keys = recipe.groupings(*_get_dictionary_columns(features))
        encodings = _get_target_encodings(features)
        impute_temperature = not _TEMPERATURE_FEATURES.isdisjoint(features)
        input_cols = _inputs(features)

        if "geohash" in input_cols:
            raw_df = readings.select(
                *(
                    column
                    for column in readings.columns
                    if column in (*input_cols, "clock")
                )
            )
            df = store(
                recipe.prepare_readings(
                    repartition_with_salt(raw_df, "geohash")
                ).select(*input_cols)
            )
        elif dictionary_keys or encodings:
            df = store(recipe.prepare_readings(spread(readings)).select(*input_cols))
        else:
            df = recipe.prepare_readings(readings)
        modes = fit_modes(
            df, [column for column in recipe.MODE_COLUMNS if column in input_cols]
        )
        df = fill_modes(df, modes)

        def fit_imputer_and_scales():
            if not impute_temperature:
                return None, _fit_scaling_stats(df, features)
            fit_imputer = (
                HierarchicalMedianImputer.fit
                if exact
                else HierarchicalMedianImputer.fit_approximate
            )
            imputer = fit_imputer(df, "temperature", recipe.TEMPERATURE_KEYS)
            with scratch_scope(df.sparkSession):
                return imputer, _fit_scaling_stats(imputer.fill(df), features)

        def fit_dictionaries():
            return (
                DictionaryEncoder.fit(df, dictionary_keys) if dictionary_keys else None
            )

        def fit_statistics():
            return (
                TargetStatistics.fit_for(df, recipe.GROUPINGS, encodings, exact=exact)
                if encodings
                else None
            )

        fit_tasks = [fit_imputer_and_scales, fit_dictionaries, fit_statistics]
        with task_per_file(df) if "geohash" in input_cols else nullcontext():
            (imputer, scales), dictionaries, statistics = concurrently(
                readings.sparkSession, fit_tasks
            )
        return cls(tuple(features), modes, scales, imputer, dictionaries, statistics)

    def with_observed_weather(self) -> FeatureModel:
        """Return a copy with the four default weather flags replaced by one per fitted value, ordered by code.

        Expects a model fitted on all features. Flag names include the dictionary code, since values may differ
        only in case or whitespace.
        """
        entries = self.dictionaries.entries.filter(
            col("dictionary") == "weather"
        ).select("code", "entry")
        flags = {
            f"weather_{code}_{re.sub('[^a-z0-9]', '', category.lower())[:20]}": category
            for code, category in sorted(entries.collect())
        }
        other_features = [
            name for name in self.features if name not in recipe.KNOWN_WEATHER_FLAGS
        ]
        insert_at = min(map(self.features.index, recipe.KNOWN_WEATHER_FLAGS))
        return replace(
            self,
            features=(*other_features[:insert_at], *flags, *other_features[insert_at:]),
            weather_flags=flags,
        )

    def fill(self, readings: DataFrame) -> DataFrame:
        """Prepare raw readings and impute missing values in the columns the features depend on."""
        df = fill_modes(recipe.prepare_readings(readings), self.modes)
        return self.cascade.fill(df) if self.cascade else df

    def spread(self, readings: DataFrame) -> DataFrame:
        """Repartition the readings across all cores, unless the lookup joins will shuffle them anyway."""
        return readings if self._shuffles(readings) else spread(readings)

    def in_parts(
        self,
        readings: DataFrame,
        transform_fn: Callable[[FeatureModel, DataFrame], DataFrame],
    ) -> ChunkedTable:
        """Apply ``transform_fn(model, readings)``, in chunks by geohash if a large input has to be shuffled.

        The shuffles for the lookup joins take several times the disk space of the stored features.
        """
        spark, n_chunks = readings.sparkSession, 1
        if self._shuffles(readings):
            rows_per_core = int(
                spark.conf.get(PART_ROWS_CONFIG_KEY, str(DEFAULT_PART_ROWS))
            )
            n_chunks = min(
                MAX_PARTS,
                math.ceil(
                    readings.count()
                    / (rows_per_core * spark.sparkContext.defaultParallelism)
                ),
            )
        if n_chunks <= 1:
            return ChunkedTable(spark, [partial(transform_fn, self, readings)])
        # Hash nulls as MISSING_KEY to match crossed keys. The salt decorrelates this hash from those of the joins.
        chunk_expr = f"pmod(xxhash64('part', coalesce(string(geohash), '{MISSING_KEY}')), {n_chunks})"
        predicates = [f"{chunk_expr} = {chunk_id}" for chunk_id in range(n_chunks)]
        return ChunkedTable(
            spark,
            [
                partial(
                    transform_fn, self._for_cells(predicate), readings.filter(predicate)
                )
                for predicate in predicates
            ],
        )

    def transform(self, readings: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per raw reading: the cleaned and imputed ``keep`` columns, followed by the features."""
        columns = {**recipe.row_columns(), **self._fitted_columns()}
        if self.statistics:
            columns.update(
                self.statistics.columns(_get_target_encodings(self.features))
            )
        features = [
            columns[name].alias(name) if name in columns else name
            for name in self.features
        ]
        joined = lookup_join(
            self.fill(readings), self._lookups, costly=self.cascade is not None
        )
        return prevent_projection_fusion(joined.select(*keep, *features))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state, including the feature order."""
        save_tasks = []
        if self.cascade:
            save_tasks.append(lambda: self.cascade.save(spark, f"{path}/temperature"))
        if self.dictionaries:
            save_tasks.append(lambda: self.dictionaries.save(f"{path}/dictionaries"))
        if self.statistics:
            save_tasks.append(lambda: self.statistics.save(f"{path}/demand"))
        concurrently(spark, save_tasks)
        state = {"features": self.features, "modes": self.modes, "scales": self.scales}
        write_json(
            spark, f"{path}/state.json", {**state, "weather_flags": self.weather_flags}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        """Load a model written by ``save``."""
        state = read_json(spark, f"{path}/state.json")
        features = tuple(state["features"])
        return cls(
            features,
            state["modes"],
            state["scales"],
            (
                None
                if _TEMPERATURE_FEATURES.isdisjoint(features)
                else HierarchicalMedianImputer.load(spark, f"{path}/temperature")
            ),
            (
                DictionaryEncoder.load(spark, f"{path}/dictionaries")
                if _get_dictionary_columns(features)
                else None
            ),
            (
                TargetStatistics.load(spark, f"{path}/demand")
                if _get_target_encodings(features)
                else None
            ),
            state["weather_flags"],
        )

    def _shuffles(self, readings: DataFrame) -> bool:
        return sum(lookup.n_bytes for lookup in self._lookups) > broadcast_budget(
            readings.sparkSession
        )

    def _for_cells(self, predicate: str) -> FeatureModel:
        imputer = self.cascade and replace(
            self.cascade,
            levels=_filter_lookups_by_cells(self.cascade.levels, predicate),
        )
        return replace(self, cascade=imputer, cells=predicate)

    @cached_property
    def _lookups(self) -> list[Lookup]:
        code_lookups = [
            self.dictionaries.lookup(*spec)
            for spec in _get_dictionary_columns(self.features).items()
        ]
        target_lookups = (
            self.statistics.lookups(_get_target_encodings(self.features))
            if self.statistics
            else []
        )
        return (
            _filter_lookups_by_cells(code_lookups + target_lookups, self.cells)
            if self.cells
            else code_lookups + target_lookups
        )

    def _fitted_columns(self) -> dict[str, Column]:
        get_stat = self.scales.get
        return {
            "day_normalized": range_scale(
                col("day_no"), get_stat("first_day"), get_stat("last_day")
            ),
            "temp_normalized": standard_scale(
                col("temperature"), get_stat("temp_mean"), get_stat("temp_std")
            ),
            "geo_frequency": coalesce("geo_frequency", lit(0)),
            "road_type_lanes": road_type_lanes(col("road_type_encoded"), col("lanes")),
            **{
                flag: equality_flag(col("weather"), category)
                for flag, category in self.weather_flags.items()
            },
        }


def _filter_lookups_by_cells(lookups: Sequence[Lookup], predicate: str) -> list[Lookup]:
    """Filter the lookups keyed on geohash by ``predicate``. Their measured sizes are kept as upper bounds."""
    return [
        (
            replace(lookup, table=lookup.table.filter(predicate))
            if "geohash" in lookup.keys
            else lookup
        )
        for lookup in lookups
    ]


def _get_dictionary_columns(features: Sequence[str]) -> dict[str, dict[str, str]]:
    """Return a feature-to-column mapping for each dictionary the features need."""
    required = (
        {*features, "road_type_encoded"}
        if "road_type_lanes" in features
        else set(features)
    )
    columns_by_dictionary = defaultdict(dict)
    for feature, (dictionary, column) in recipe.DICTIONARY_FEATURES.items():
        if feature in required:
            columns_by_dictionary[dictionary][feature] = column
    return columns_by_dictionary


def _get_target_encodings(features: Sequence[str]) -> dict[str, TargetEncoding]:
    return {
        name: encoding
        for name, encoding in recipe.TARGET_FEATURES.items()
        if name in features
    }


def _inputs(features: Sequence[str]) -> list[str]:
    """Return the prepared columns required to fit these features."""
    encodings = _get_target_encodings(features).values()
    grouping_names = [
        *_get_dictionary_columns(features),
        *(name for encoding in encodings for name in encoding.chain),
    ]
    columns = {
        "day_no",
        *(key for name in grouping_names for key in recipe.GROUPINGS[name]),
    }
    if encodings:
        columns.add("demand")
    if not _WEATHER_FEATURES.isdisjoint(features):
        columns.add("weather")
    if not _TEMPERATURE_FEATURES.isdisjoint(features):
        columns.update(("temperature", *recipe.TEMPERATURE_KEYS))
    return sorted(columns)


def _fit_scaling_stats(
    df: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    agg_exprs = []
    if "day_normalized" in features:
        agg_exprs += [
            F.min("day_no").alias("first_day"),
            F.max("day_no").alias("last_day"),
        ]
    if "temp_normalized" in features:
        agg_exprs += [
            avg("temperature").alias("temp_mean"),
            stddev("temperature").alias("temp_std"),
        ]
    return df.agg(*agg_exprs).first().asDict() if agg_exprs else {}
