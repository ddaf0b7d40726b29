import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from slotcast.operators import quantiles
from slotcast.operators.quantiles import exact_quantiles
from slotcast.sources.tables import create_small_df
from tests.helpers import get_physical_plan, watching_writes

QUANTILES = {"low": 0.25, "middle": 0.5, "top": 1.0}
SCHEMA = "key string, value double, times bigint"


def assert_exact_quantiles(spark, rows, probabilities, max_group_rows):
    df = create_small_df(spark, rows, SCHEMA).repartition(3)
    actual = exact_quantiles(
        df,
        ["key"],
        "value",
        probabilities,
        weight="times",
        max_group_rows=max_group_rows,
    ).collect()
    assert {row.key for row in actual} == {key for key, _, _ in rows}
    for row in actual:
        values = [
            value
            for key, value, weight in rows
            if key == row.key and value is not None
            for _ in range(weight)
        ]
        for name, probability in probabilities.items():
            assert row[name] == (
                pytest.approx(np.quantile(values, probability), rel=1e-12, abs=0)
                if values
                else None
            )


@pytest.mark.parametrize("max_group_rows", [None, 1, 50])
def test_matches_numpy_on_edge_case_distributions(spark, max_group_rows):
    rng = random.Random(1)
    groups = {
        "skewed": [rng.random() ** 4 for _ in range(2000)],
        "ties": [float(rng.randrange(3)) for _ in range(501)],
        "constant": [0.1] * 100,
        "two far halves": [
            offset + rng.random() for offset in (-1e9, 1e12) for _ in range(100)
        ],
        "outlier": [1e300, *(rng.random() for _ in range(199))],
        "neighbouring doubles": [1 + step * 2**-52 for step in range(101)],
        "one": [4.0],
        "gaps only": [None] * 80,
        None: [None, *(rng.gauss(0, 1) for _ in range(300))],
    }
    assert_exact_quantiles(
        spark,
        [(key, value, 1) for key, values in groups.items() for value in values],
        QUANTILES,
        max_group_rows,
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"), st.integers(-50, 50).map(float), st.integers(1, 9)
        ),
        min_size=5,
    )
)
def test_weights_count_as_repeated_rows(spark, rows):
    assert_exact_quantiles(spark, rows, {"middle": 0.5}, max_group_rows=2)


def test_global_quantiles_with_additional_aggregates(spark):
    df = spark.range(1000).select(col("id").cast("double").alias("value"))
    result_df = exact_quantiles(
        df,
        [],
        "value",
        QUANTILES,
        aggregates=[avg("value"), F.min("value")],
        max_group_rows=10,
    )
    assert result_df.collect() == [(499.5, 0, 249.75, 499.5, 999)]


def test_only_small_groups_are_collected_in_memory(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_from_sorted_list", lambda probability: lit(-1.0))
    df = spark.range(200_000).selectExpr(
        "if(id < 199000, 'busy', 'quiet') AS key", "double(id) AS value"
    )
    assert dict(exact_quantiles(df, ["key"], "value", {"median": 0.5}).collect()) == {
        "busy": 99_499.5,
        "quiet": -1,
    }


def test_quantiles_share_scans_and_later_passes_read_only_candidate_ranges(spark):
    df = spark.range(6000).selectExpr("id % 10 * 1e9 + id AS value")

    def count_scans_and_max_written_rows(probabilities):
        written_dfs = []
        with watching_writes(written_dfs.append):
            result_df = exact_quantiles(
                df, [], "value", probabilities, max_group_rows=100
            )
        values = [i % 10 * 1e9 + i for i in range(6000)]
        assert list(result_df.first()) == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-15
        )
        n_scans = sum(
            get_physical_plan(table).count("Range (0, 6000")
            for table in [*written_dfs, result_df]
        )
        return n_scans, max(table.count() for table in written_dfs)

    assert count_scans_and_max_written_rows({"one": 0.25}) == (3, 600)
    assert count_scans_and_max_written_rows(
        {"one": 0.25, "two": 0.55, "three": 0.75}
    ) == (3, 1800)
