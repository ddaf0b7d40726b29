"""Tests that bundled features produce the same histograms and tree splits as unbundled features."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from slotcast.models import boosted
from slotcast.models.bundles import FeatureBundleLayout


def make_synthetic_bins(n_rows, seed):
    hour, noise, independent = np.random.default_rng(seed).integers(
        0, [[24], [64], [64]], (3, n_rows)
    )
    return np.array(
        [hour, noise, hour // 6, hour % 2, independent, 63 - noise, 0 * hour], np.uint8
    )


@pytest.fixture(scope="module")
def layout():
    return FeatureBundleLayout.bundled(make_synthetic_bins(5000, seed=0))


def test_only_dependent_features_are_bundled(layout):
    hour, noise, quarter, parity, independent, inverted_noise, _ = layout.columns
    assert hour == quarter == parity and noise == inverted_noise
    assert len({hour, noise, independent}) == len(layout.n_codes) == 3


def test_unseen_bin_combinations_are_flagged_as_inexact(layout):
    bins = make_synthetic_bins(1000, seed=1)
    bins[3, :10] ^= 1
    bins[6, 10:20] = 255
    codes, is_exact = layout.encode(bins)
    assert np.flatnonzero(~is_exact).tolist() == list(range(20))
    assert (np.take_along_axis(layout.bins, codes[layout.columns], axis=1) == bins)[
        :, is_exact
    ].all()


def test_code_histograms_convert_to_bin_histograms(layout):
    bins = make_synthetic_bins(5000, seed=2)
    code_counts = np.array(
        [np.bincount(codes, None, layout.width) for codes in layout.encode(bins)[0]]
    )
    assert (
        layout.by_bin(code_counts, bins.max(axis=1) + 1)
        == np.concatenate(list(map(np.bincount, bins)))
    ).all()


def test_bundled_layout_with_fallback_rows_trains_same_trees_as_unbundled(
    spark, monkeypatch
):
    features_expr = (
        "array(id % 24, id % 24 div 6, (id + int(id < 24)) % 2, pmod(hash(id), 7))"
    )
    df = spark.range(6000, numPartitions=2).selectExpr(
        "id AS row_id", f"{features_expr}::array<float> AS features"
    )
    df = df.selectExpr(
        "*", "sin(features[0]) + features[2] * features[3] / 9 AS demand"
    )
    splits = [(col("row_id") % 5 > 0, col("row_id") % 5 == 0)]
    monkeypatch.setattr(boosted, "EDGE_SAMPLE_ROWS", 1)
    monkeypatch.setattr("slotcast.models.bundles._MAX_LONE_SHARE", 1)

    def train_booster():
        booster = boosted.Booster(
            0, 0.3, 3, 5, row_share=0.8, feature_share=1.0, patience=None, budget=2
        )
        boosted.train_boosters(df, splits, [booster], n_bins=24, seed=1)
        return np.concatenate(booster.trees), booster.held_out_errors

    blocks = boosted._bin_features(df, splits, n_bins=24, seed=1)[0].collect()
    assert {len(block.bins) // len(block.roles) for block in blocks} == {1, 4}
    nodes, errors = train_booster()
    monkeypatch.setattr(
        FeatureBundleLayout,
        "bundled",
        lambda sample: FeatureBundleLayout.plain(sample.max(axis=1) + 1),
    )
    expected_nodes, expected_errors = train_booster()
    assert np.array(nodes.tolist()) == pytest.approx(
        np.array(expected_nodes.tolist()), abs=1e-12
    )
    assert errors == pytest.approx(expected_errors, abs=1e-12)
