from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from slotcast.operators import lookup
from slotcast.operators.lookup import (
    BROADCAST_BUDGET_SETTING,
    Lookup,
    semi_join_lookup,
    lookup_join,
)
from slotcast.operators.skew import salt_count_sql
from slotcast.sources.tables import create_small_df
from tests.helpers import get_physical_plan, settings

NO_BROADCAST_CONF = {BROADCAST_BUDGET_SETTING: 0, "spark.sql.adaptive.enabled": "false"}
N_ROWS = 30_000


@pytest.fixture(scope="module")
def squares(spark):
    return Lookup.of(
        spark.range(900).select(
            col("id").alias("key"), (col("id") ** 2).alias("square")
        ),
        ["key"],
    )


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    return spark.range(N_ROWS, numPartitions=4).select(
        "id", key.cast("int").alias("key")
    )


def get_max_partition_fraction(df):
    return (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        / df.count()
    )


def test_small_lookup_with_known_size_is_broadcast(spark, squares):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(make_skewed_df(spark, 7), [squares])
    )


def test_broadcast_budget_is_shared_across_lookups(spark, squares):
    second_lookup = Lookup(
        squares.table.withColumnRenamed("square", "twin"), squares.keys, squares.n_bytes
    )
    with settings(spark, {BROADCAST_BUDGET_SETTING: squares.n_bytes + 1}):
        assert (
            get_physical_plan(
                lookup_join(make_skewed_df(spark, 7), [squares, second_lookup])
            ).count("SortMergeJoin")
            == 1
        )


def test_size_estimate_includes_string_length(spark):
    assert (
        Lookup.of_stored(
            create_small_df(spark, [("x" * 5000,)], "key string"), ["key"]
        ).n_bytes
        > 5000
    )


@pytest.mark.parametrize("max_probe_rows", [0, N_ROWS])
@pytest.mark.parametrize("hot_key", [7, 5000, None], ids=["known", "unknown", "null"])
def test_hot_key_is_salted_without_dropping_rows(
    spark, squares, monkeypatch, hot_key, max_probe_rows
):
    monkeypatch.setattr(lookup, "MAX_PROBE_ROWS", max_probe_rows)
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(make_skewed_df(spark, hot_key), [squares])
        assert joined_df.columns == ["id", "key", "square"]
        assert joined_df.count() == N_ROWS
        assert joined_df.filter(
            ~col("square").eqNullSafe(when(col("key") < 900, col("key") ** 2))
        ).isEmpty()
        assert get_max_partition_fraction(joined_df) < 0.2


def test_duplicate_rows_are_distributed_across_partitions(spark, squares):
    duplicates_df = spark.range(N_ROWS, numPartitions=64).select(
        (col("id") * 0 + 7).alias("key")
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert get_max_partition_fraction(lookup_join(duplicates_df, [squares])) < 0.3


def test_lookups_with_same_join_key_shuffle_input_once(spark, squares):
    second_lookup = Lookup(
        squares.table.withColumnRenamed("square", "twin"), squares.keys, squares.n_bytes
    )
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            lookup_join(make_skewed_df(spark, 7), [squares, second_lookup])
        )
    assert plan.count("Exchange hashpartitioning(_row_hash") == 1


@pytest.mark.parametrize(
    ("n_parts", "n_shuffles"), [(3, 1), (lookup.MAX_CANDIDATES + 1, 2)]
)
def test_composite_key_reuses_shuffle_unless_prefix_has_too_many_candidates(
    spark, squares, n_parts, n_shuffles
):
    lookup_df = spark.range(10 * n_parts).selectExpr(
        "id % 10 AS key", "id div 10 AS part", "id AS found"
    )
    df = make_skewed_df(spark, 7).withColumn("part", col("id") % 100)
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(df, [squares, Lookup.of(lookup_df, ["key", "part"])])
        assert (
            get_physical_plan(joined_df).count("Exchange hashpartitioning(_row_hash")
            == n_shuffles
        )
        assert (
            joined_df.filter(
                f"found <=> if(key < 10 AND part < {n_parts}, part * 10 + key, NULL)"
            ).count()
            == N_ROWS
        )
        assert joined_df.count() == N_ROWS


def test_lookup_join_is_null_safe(spark):
    name_lookup = Lookup.of_stored(
        create_small_df(spark, [(None, "none"), (0, "zero")], "key int, name string"),
        ["key"],
    )
    df = create_small_df(spark, [(None,), (0,), (1,)], "key int")
    assert dict(lookup_join(df, [name_lookup]).collect()) == {
        None: "none",
        0: "zero",
        1: None,
    }


def test_lookup_join_handles_hash_collisions(spark):
    keys = [(1, None, None), (None, 1, None), (None, 1, "nan")]
    lookup_df = create_small_df(
        spark,
        [(*key, i) for i, key in enumerate(keys)],
        "a int, b int, c string, position int",
    )
    joined_df = lookup_join(
        lookup_df.drop("position"), [Lookup.of_stored(lookup_df, ["a", "b", "c"])]
    )
    assert joined_df.orderBy("position").collect() == lookup_df.collect()


def test_semi_join_keeps_only_matching_keys(spark, squares):
    df = create_small_df(spark, [(5,), (5000,)], "key bigint")
    assert semi_join_lookup(df, squares).collect() == [(5,)]


def test_salt_count_scales_with_key_frequency_and_is_uncapped(spark):
    salt_counts_df = spark.range(3).selectExpr(
        salt_count_sql("id", {1: 1 / 3, 2: 1e-5}, n_tasks=100_000)
    )
    assert [row[0] for row in salt_counts_df.collect()] == [1, 2**21, 32]


@pytest.mark.parametrize("max_probe_rows", [0, N_ROWS])
def test_lookups_with_common_key_prefix_use_one_join_and_match_broadcast_result(
    spark, monkeypatch, max_probe_rows
):
    def make_lookup(keys, key_schema, value_col):
        lookup_df = create_small_df(
            spark,
            [(*key, i) for i, key in enumerate(keys)],
            f"{key_schema}, {value_col} int",
        )
        return Lookup.of_stored(lookup_df, lookup_df.columns[:-1])

    cells = ["a", "", "nan", None]
    hours = [1, 10, None]
    kinds = ["x", "", "nan", None]
    lookups = [
        make_lookup(product(cells), "cell string", "by_cell"),
        make_lookup(product(cells, hours), "cell string, hour int", "by_hour"),
        make_lookup(product(cells[:3], kinds), "cell string, kind string", "by_kind"),
        replace(
            make_lookup(
                product(cells[:3], ["1", "nan"]), "cell string, hour string", "spelled"
            ),
            spells_nulls=True,
        ),
    ]
    keys = [
        *product([*cells, "new"], [*hours, 5], [*kinds, "new"]),
        *[("a", 1, "x")] * 200,
    ]
    df = create_small_df(
        spark,
        [(i, *key) for i, key in enumerate(keys)],
        "id int, cell string, hour int, kind string",
    )
    expected = lookup_join(df, lookups).toArrow().sort_by("id")
    monkeypatch.setattr(lookup, "MAX_PROBE_ROWS", max_probe_rows)
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(df, lookups)
        assert get_physical_plan(joined_df).count("SortMergeJoin") == 1
        assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 2
        assert joined_df.toArrow().sort_by("id").equals(expected)
