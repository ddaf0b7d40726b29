"""Tests that check approximate and numerical jobs against their accuracy guarantees by brute force."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit

from slotcast.features import recipe
from slotcast.models.effects import fit_two_way_effects
from slotcast.operators.correlation import correlation_matrix
from slotcast.plans import encoding, exploration, imputation
from slotcast.plans.feature_extraction import extract_feature_tables
from slotcast.plans.sql_equivalents import get_equivalent_sql
from slotcast.sources.tables import create_small_df
from tests.helpers import connect_duckdb, get_sample_dir, read_shared_view
from tests.made_up_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


def assert_rank_within_tolerance(estimate, values, quantile):
    assert (values < estimate).mean() <= quantile + 0.002
    assert (values <= estimate).mean() >= quantile - 0.002


def test_approximate_medians(spark, data_dir):
    labelled_pdf = read_shared_view(data_dir, "labelled")
    groups = {("all", ""): labelled_pdf.demand}
    for name, (key,) in recipe.groupings("geo", "hour", "timeslot", "dow").items():
        groups.update(
            {
                (name, str(value)): group.demand
                for value, group in labelled_pdf.groupby(key)
            }
        )
    actual = {
        row[:2]: row
        for row in encoding.approx_demand_medians(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key].n_labels == len(values)
        assert_rank_within_tolerance(actual[key].demand_median, values, 0.5)


def test_approximate_quartiles(spark, data_dir):
    groups = dict(
        list(read_shared_view(data_dir, "labelled").groupby("weather").demand)
    )
    actual = {
        row.weather: row
        for row in exploration.approx_demand_quartiles(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for weather, values in groups.items():
        row = actual[weather]
        assert (row.n_rows, row.demand_min, row.demand_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_rank_within_tolerance(estimate, values, quantile)


def test_approximate_key_counts(spark, data_dir):
    readings_pdf = read_shared_view(data_dir, "readings")
    actual = dict(encoding.approx_key_counts(spark, data_dir).collect())
    assert len(actual) == 7
    for name, estimate in actual.items():
        assert estimate == pytest.approx(
            len(readings_pdf.drop_duplicates(list(recipe.GROUPINGS[name]))), rel=0.03
        )


def test_approximate_hierarchical_imputation(spark, data_dir):
    key_cols = ["is_train", "row_id"]
    exact_pdf = (
        read_shared_view(data_dir, "with_temperature")
        .query("origin != 'feed'")
        .set_index(key_cols)
        .sort_index()
    )
    approx_pdf = (
        imputation.approx_impute_temperature(spark, data_dir)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert approx_pdf.fill_level.tolist() == exact_pdf.fill_level.tolist()
    combined_pdf = exact_pdf.assign(
        estimate=approx_pdf.temperature.to_numpy(), everything=0
    )
    assert combined_pdf.query("fill_level == 0").eval("estimate == temperature").all()
    for level, group_cols in enumerate(
        (["geohash", "hour", "weather"], ["hour", "weather"], "weather", "everything"),
        1,
    ):
        groups = combined_pdf.groupby(group_cols)
        for group_key, imputed in combined_pdf[
            combined_pdf.fill_level == level
        ].groupby(group_cols):
            group = groups.get_group(group_key)
            assert imputed.estimate.nunique() == 1
            assert_rank_within_tolerance(
                imputed.estimate.iloc[0], group.estimate[group.fill_level < level], 0.5
            )


def assert_least_squares(effects, readings_pdf):
    effects = effects.toPandas().set_index(["factor", "factor_value"]).sort_index()
    residual = readings_pdf.demand - effects.effect["all", ""]
    factors = {"geo": readings_pdf.geohash, "hour": readings_pdf.hour.astype(str)}
    for factor, values in factors.items():
        residual -= values.map(effects.effect[factor])
    for factor, values in factors.items():
        assert effects.n_rows[factor].to_dict() == values.value_counts().to_dict()
        assert residual.groupby(values).mean().abs().max() < 1e-9
        assert (
            abs(np.average(effects.effect[factor], weights=effects.n_rows[factor]))
            < 1e-9
        )


def test_location_and_hour_effects(spark, data_dir):
    labelled_pdf = read_shared_view(data_dir, "labelled").dropna(subset="hour")
    assert_least_squares(
        exploration.location_hour_effects(spark, data_dir),
        labelled_pdf[labelled_pdf.hour.between(0, 23)],
    )


def test_effects_when_locations_have_disjoint_hours(spark):
    cases = [
        ("a", 0, 0.1),
        ("a", 1, 0.3),
        ("a", 1, 0.4),
        ("b", 5, 0.9),
        ("c", 6, 0.2),
        ("c", 7, 0.6),
        ("d", 7, 0.5),
    ]
    df = create_small_df(spark, cases, "geohash string, hour int, demand double")
    assert_least_squares(fit_two_way_effects(df), df.toPandas())


def test_feature_correlations(spark, tmp_path):
    data_dir = write_tables(tmp_path, make_edge_case_tables())
    features_pdf = (
        connect_duckdb(data_dir)
        .sql(get_equivalent_sql(extract_feature_tables))
        .df()
        .dropna(subset="demand")
    )
    expected = features_pdf.drop(columns=["is_train", "row_id"]).fillna(0).corr()
    actual = exploration.feature_correlations(spark, data_dir).collect()
    assert len({row[:2] for row in actual}) == 2850
    for column_a, column_b, correlation in actual:
        assert expected.columns.get_loc(column_a) < expected.columns.get_loc(column_b)
        assert correlation == pytest.approx(expected[column_a][column_b], abs=1e-9)


def test_correlation_of_tiny_offset_and_constant_columns(spark):
    x = col("id").cast("double")
    df = spark.range(100).select(
        array(x, x * -1e-12, x + 1e12, lit(0.1)).alias("values")
    )
    x_corr_df = correlation_matrix(
        df, "values", ["x", "tiny", "offset", "constant"]
    ).where("column_a = 'x'")
    assert dict(x_corr_df.drop("column_a").collect()) == pytest.approx(
        {"tiny": -1, "offset": 1, "constant": None}
    )


def test_exploration_report_matches_written_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", make_edge_case_tables())
    report_pdf = exploration.exploration_report(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert (report_pdf.chart.nunique(), report_pdf.table_name.nunique()) == (3, 5)
    for (table_name, metric), group in report_pdf.groupby(["table_name", "figure"]):
        assert sorted(group.value) == sorted(
            pd.read_parquet(tmp_path / table_name)[metric]
        )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (encoding.approx_demand_medians, 0),
        (encoding.approx_key_counts, 7),
        (imputation.approx_impute_temperature, 0),
        (exploration.approx_demand_quartiles, 0),
        (exploration.location_hour_effects, 0),
        (exploration.feature_correlations, 2850),
    ],
)
def test_empty_tables(spark, tmp_path, job, n_rows):
    assert len(job(spark, write_tables(tmp_path, {})).collect()) == n_rows


def test_key_counts_are_unaffected_by_duplicate_rows_and_file_layout(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.01")
    pq.write_table(
        pq.read_table(f"{sample_dir}/traffic_test.parquet")[:1000],
        tmp_path / "traffic_test.parquet",
    )
    (tmp_path / "traffic_train.parquet").mkdir()
    estimates = []
    for name in ("once", "again"):
        shutil.copy(
            f"{sample_dir}/traffic_train.parquet",
            tmp_path / f"traffic_train.parquet/{name}.parquet",
        )
        estimates.append(
            dict(encoding.approx_key_counts(spark, str(tmp_path)).collect())
        )
    assert estimates[0] == estimates[1]
