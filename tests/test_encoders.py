"""Tests for imputation, dictionary encoding, target encoding and the feature model, using hand-computed cases."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from slotcast.features import recipe
from slotcast.features.model import FeatureModel
from slotcast.features.tables import FeatureTables
from slotcast.models.cross_validation import build_model_input
from slotcast.operators.dictionaries import DictionaryEncoder
from slotcast.operators.impute import HierarchicalMedianImputer, fit_modes
from slotcast.operators.lookup import BROADCAST_BUDGET_SETTING, lookup_join
from slotcast.operators.target import TargetStatistics
from slotcast.plans.feature_extraction import extract_feature_tables
from slotcast.sources.tables import (
    read_deduplicated_messages,
    read_readings,
    create_small_df,
    union_tagged,
)
from tests.helpers import (
    assert_matches_sql,
    assert_tables_equal,
    get_physical_plan,
    settings,
    watching_writes,
)
from tests.made_up_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return FeatureModel.fit(read_readings(spark, data_dir))


def test_mode_breaks_ties_by_smallest_value(spark):
    df = create_small_df(
        spark,
        [(value, None) for value in ("b", "a", "b", "a", None, None, None)],
        "tied string, none string",
    )
    assert fit_modes(df, ["tied", "none"]) == {"tied": "a"}


def test_each_imputation_level_includes_previously_imputed_values(spark):
    cases = [
        ("a", 0, "Sunny", 10.0, 10.0, 0),
        ("a", 0, "Sunny", None, 10.0, 1),
        ("b", 0, "Sunny", 20.0, 20.0, 0),
        ("b", 0, "Sunny", 30.0, 30.0, 0),
        ("c", 0, "Sunny", None, 15.0, 2),
        ("a", 1, "Sunny", 40.0, 40.0, 0),
        ("a", 2, "Sunny", None, 17.5, 3),
        ("a", 0, "Rainy", 0.0, 0.0, 0),
        ("a", 0, "Snowy", None, 16.25, 4),
    ]
    df = create_small_df(
        spark,
        cases,
        "geohash string, hour int, weather string, temperature double, wanted double, level int",
    )
    imputed = (
        HierarchicalMedianImputer.fit(df, "temperature", recipe.TEMPERATURE_KEYS)
        .fill(df)
        .collect()
    )
    assert len(imputed) == len(cases)
    assert [(row.temperature, row.fill_level) for row in imputed] == [
        (row.wanted, row.level) for row in imputed
    ]


def test_imputed_median_is_exact_for_large_group_of_distinct_values(spark):
    value = when(col("id") < 60_000, col("id") / 2)
    df = spark.range(60_003).select(
        when(col("id") < 60_001, "a").alias("cell"),
        when(col("id") < 60_002, "dry").alias("sky"),
        value.alias("value"),
    )
    imputed_df = (
        HierarchicalMedianImputer.fit(df, "value", ["cell", "sky"])
        .fill(df)
        .filter("fill_level > 0")
    )
    assert dict(imputed_df.select("fill_level", "value").collect()) == dict.fromkeys(
        (1, 2, 3), 14_999.75
    )


def test_composite_keys_are_encoded_in_lexicographic_order(spark):
    df = create_small_df(
        spark,
        [(hour, "Sunny") for hour in (1, 2, 10, None)],
        "hour int, weather string",
    )
    code_lookup = DictionaryEncoder.fit(df, {"pair": ("hour", "weather")}).lookup(
        "pair", {"code": "code"}
    )
    assert dict(lookup_join(df, [code_lookup]).select("hour", "code").collect()) == {
        10: 0,
        1: 1,
        2: 2,
        None: 3,
    }


def test_composite_keys_with_same_concatenation_share_a_code(spark):
    train_df = create_small_df(
        spark, [("a_b", "c"), ("a", "a")], "left string, right string"
    )
    test_df = create_small_df(
        spark, [("a", "b_c"), ("a_b", "c"), ("a", "b")], "left string, right string"
    )
    code_lookup = DictionaryEncoder.fit(train_df, {"pair": ("left", "right")}).lookup(
        "pair", {"code": "code"}
    )
    assert dict(
        lookup_join(test_df, [code_lookup]).select("right", "code").collect()
    ) == {"b_c": 1, "c": 1, "b": None}


def test_codes_are_dense_across_many_partitions(spark):
    df = spark.range(5000).select(
        col("id").alias("many"), (col("id") % 12).alias("few")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        entries = DictionaryEncoder.fit(
            df, {"many": ("many",), "few": ("few",)}
        ).entries.collect()
    for name, cardinality in (("many", 5000), ("few", 12)):
        actual = {row.code: row.entry for row in entries if row.dictionary == name}
        assert actual == dict(enumerate(sorted(map(str, range(cardinality)))))


def test_target_encoding_fallbacks(spark):
    prior_std = 0.322749
    cases = {
        ("a", 0, "R", 0.125): (0.375, 0.25, 3, 0.25, 0.25, 0.375),
        ("a", 0, "R", 0.375): (0.375, 0.25, 3, 0.25, 0.25, 0.375),
        ("a", 1, "R", 0.625): (0.375, 0.25, 3, 0.625, 0.25, 0.375),
        ("b", 0, "H", 0.875): (0.875, 0, 1, 0.875, prior_std, 0.875),
        ("a", 5, "H", None): (0.375, 0.25, 3, 0.375, prior_std, 0.5),
        ("z", 0, "R", None): (0.5, prior_std, 0, 0.5, 0.25, 0.5),
    }
    names = "geo_demand_mean geo_demand_std geo_demand_count geo_hour_demand_mean road_demand_std geo_road_demand_mean"
    encodings = {name: recipe.TARGET_FEATURES[name] for name in names.split()}
    df = create_small_df(
        spark, list(cases), "geohash string, hour int, road_type string, demand double"
    )
    encoded = (
        TargetStatistics.fit_for(df, recipe.GROUPINGS, encodings)
        .encode(df, encodings)
        .collect()
    )
    assert {row[:4]: pytest.approx(row[4:], abs=1e-6) for row in encoded} == cases


def test_union_tagged_nulls_out_test_labels(spark):
    df = create_small_df(spark, [(1, 0.5)], "row_id bigint, demand double")
    assert sorted(union_tagged(df, df).collect()) == [(0, 1, None), (1, 1, 0.5)]


def test_features_match_sql_with_broadcast_disabled(spark, data_dir):
    with settings(spark, {BROADCAST_BUDGET_SETTING: 0}):
        assert_matches_sql(
            extract_feature_tables(spark, data_dir), extract_feature_tables, data_dir
        )


def test_shuffle_join_path_scans_only_required_tables_and_partitions(
    spark, fitted, data_dir, tmp_path
):
    plans = []
    with settings(
        spark, {BROADCAST_BUDGET_SETTING: 0, "spark.sql.maxMetadataStringLength": 1000}
    ):
        with watching_writes(lambda df: plans.append(get_physical_plan(df))):
            FeatureTables.build(
                read_readings(spark, data_dir), str(tmp_path), model=fitted
            )
    raw_scans = sorted(
        re.findall(r"traffic_(train|test)\.parquet", plan) for plan in plans
    )
    assert raw_scans == [[], [], ["test"], ["test"], ["train"], ["train"]]
    for partition_col in ("dictionary", "grouping_name"):
        scans = re.findall(
            rf"FileScan parquet \[[^]]*{partition_col}#.*", "\n".join(plans)
        )
        assert len(scans) == 26 and all(
            f"PartitionFilters: [isnotnull({partition_col}" in scan for scan in scans
        )


def test_observed_weather_flags_are_saved_and_loaded(spark, fitted, tmp_path):
    model = fitted.with_observed_weather()
    model.save(spark, str(tmp_path))
    loaded = FeatureModel.load(spark, str(tmp_path))
    assert (loaded.features, loaded.weather_flags) == (
        model.features,
        model.weather_flags,
    )
    assert {"", "sunny", "Sunny", "Rainy ", "Windy"} < set(model.weather_flags.values())
    assert len(set(model.features)) == 71 + len(model.weather_flags)


def test_every_feature_is_in_exactly_one_family():
    assert sorted(
        name for family in recipe.FEATURE_FAMILIES.values() for name in family
    ) == sorted(recipe.FEATURES)


def test_loaded_feature_model_matches_fitted_model(spark, fitted, data_dir, tmp_path):
    fitted.save(spark, f"{tmp_path}/state")
    messages_df = read_deduplicated_messages(spark, data_dir)
    relabelled_df = messages_df.withColumn("demand", lit(9.0))
    actual_df = FeatureModel.load(spark, f"{tmp_path}/state").transform(
        relabelled_df, ["message_id"]
    )
    assert_tables_equal(
        actual_df.toArrow(), fitted.transform(messages_df, ["message_id"]).toArrow()
    )


def test_feature_plan_codegen_stays_below_jit_method_size_limit(
    spark, fitted, data_dir
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        vectors_df = build_model_input(
            fitted.transform(read_readings(spark, data_dir), ["row_id"]),
            recipe.FEATURES,
            ["row_id"],
        )
        codegen_output = spark._jvm.PythonSQLUtils.explainString(
            vectors_df._jdf.queryExecution(), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000


def test_unknown_features_are_rejected(spark):
    with pytest.raises(ValueError, match="Unknown features: moon_phase"):
        FeatureModel.fit(spark.range(1), ["hour", "moon_phase"])
