import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotcast.llm import jobs
from slotcast.llm.quality import FourierFeatures, QualityModel, fit_isotonic_curve
from slotcast.sources.tables import create_small_df
from tests.helpers import get_sample_dir
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    generate_text,
    read_sample_rows,
)

# Synthetic data: every other text is deliberately corrupted with uppercase and exclamation marks.
MIXED_TEXTS = [
    generate_text(i, 80) if i % 2 else generate_text(i, 80).upper().replace(" ", "!! ")
    for i in range(120)
]


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def collect_scores(model, df):
    return [row["score"] for row in collect_sorted(model.score(df))]


@pytest.fixture(scope="module")
def sample_scores(spark):
    return pd.DataFrame(
        collect_sorted(jobs.quality_scores(spark, get_sample_dir("sf0.01")))
    )


def test_predicts_held_out_labels_with_calibrated_scores(sample_scores):
    assert sample_scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in sample_scores.doc_id
    ]
    assert (
        sample_scores.score.between(0, 1).all()
        and (sample_scores.predicted == (sample_scores.score >= 0.5)).all()
    )
    holdout = sample_scores.query("held_out").merge(
        pd.DataFrame(read_sample_rows("labels", "sf0.01"))
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.9
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.02


def test_held_out_labels_language_and_source_do_not_leak_into_scores(
    spark, sample_scores, tmp_path
):
    labels = pd.DataFrame(read_sample_rows("labels", "sf0.01"))
    held_out = labels.doc_id.isin(sample_scores.query("held_out").doc_id)
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    documents = pd.DataFrame(read_sample_rows("documents", "sf0.01")).assign(
        lang="xx", source="other"
    )
    documents.iloc[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    rerun_scores = [
        row["score"]
        for row in collect_sorted(jobs.quality_scores(spark, str(tmp_path)))
    ]
    assert rerun_scores == pytest.approx(sample_scores.score.tolist(), abs=1e-6)


def test_model_fit_on_bounded_sample_scores_edge_cases_and_round_trips(spark, tmp_path):
    labels = [(i, i % 2) for i in range(100)] + [(1, 1), (None, 0), (3, None), (5, 7)]
    model = QualityModel.fit(
        create_documents_df(spark, MIXED_TEXTS),
        create_labels_df(spark, labels),
        max_labels=50,
    )
    assert [
        round(score)
        for score in collect_scores(model, create_documents_df(spark, MIXED_TEXTS))
    ] == [0, 1] * 60

    edge_scores = collect_scores(model, create_documents_df(spark, EDGE_CASE_TEXTS))
    assert (
        all(0 <= score <= 1 for score in edge_scores)
        and edge_scores[0] == edge_scores[1]
        and edge_scores[-2] == edge_scores[-3]
    )
    model.save(spark, f"{tmp_path}/model.json")
    assert (
        collect_scores(
            QualityModel.load(spark, f"{tmp_path}/model.json"),
            create_documents_df(spark, EDGE_CASE_TEXTS),
        )
        == edge_scores
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(0, 1)], 1), ([(0, 0), (1, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    documents_df = create_documents_df(spark, MIXED_TEXTS[:4])
    assert (
        collect_scores(
            QualityModel.fit(documents_df, create_labels_df(spark, marks)), documents_df
        )
        == [score] * 4
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 5))
    features = FourierFeatures.draw(np.zeros(5), np.ones(5), 20_000, seed=1)(points)
    squared_distances = np.square(points[:, None] - points).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 20), abs=0.02
    )


@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(4, 9)), min_size=1, max_size=9)
)
def test_isotonic_curve_matches_minimax_formula(bins):
    def mean(first, last):
        label_sum, count = np.sum(bins[first : last + 1], axis=0)
        return label_sum / count

    indices = range(len(bins))
    expected = [
        max(
            min(mean(first, last) for last in indices[i:]) for first in indices[: i + 1]
        )
        for i in indices
    ]
    assert np.interp(
        indices,
        *fit_isotonic_curve((i, *bin_stats) for i, bin_stats in enumerate(bins)),
    ) == pytest.approx(expected)
