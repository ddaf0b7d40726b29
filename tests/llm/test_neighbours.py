import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slotcast.llm import jobs, neighbours
from slotcast.llm.kmeans_tree import KMeansTree
from slotcast.llm.neighbours import NeighbourIndex
from slotcast.sources.storage import scratch_scope
from slotcast.sources.tables import create_small_df
from tests.helpers import get_sample_dir
from tests.llm.made_up_texts import read_sample_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def verify_and_compute_recall(result, vectors, query_ids, k=10):
    """Verify ranking and exact scores against a brute-force search, and return recall@k."""
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    results_by_query = dict(
        list(result.toPandas().sort_values("rank").groupby("query_id"))
    )
    hits = 0
    assert set(results_by_query) == set(query_ids)
    for query_id, rows in results_by_query.items():
        distances = np.linalg.norm(points - vectors[query_id], axis=1)
        exact_distances = {
            vec_id: distance
            for distance, vec_id in sorted(zip(distances, ids))
            if vec_id != query_id
        }
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows.score.tolist() == pytest.approx(
            [exact_distances[vec_id] for vec_id in rows.vec_id], rel=1e-14, abs=0
        )
        assert list(zip(rows.score, rows.vec_id)) == sorted(
            set(zip(rows.score, rows.vec_id))
        )
        hits += len(set(rows.vec_id) & set(list(exact_distances)[:k]))
    return hits / (k * len(results_by_query))


def make_clustered_vectors(n_rows):
    rng = np.random.default_rng(2)
    return rng.normal(size=(40, 8))[rng.integers(40, size=n_rows)] * 5 + rng.normal(
        size=(n_rows, 8)
    )


def test_recall_on_sample_embeddings(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows("embeddings", "sf0.1")
    }
    result = jobs.nearest_embeddings(spark, get_sample_dir("sf0.1"))
    assert (
        verify_and_compute_recall(
            result, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_held_out_queries_reach_target_recall_with_few_leaf_visits_and_split_tiles(
    spark,
):
    points = make_clustered_vectors(3000)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_small_df(spark, list(vectors.items()), SCHEMA)
    index = NeighbourIndex.build(df, leaf_rows=16, sample_rows=1500)
    result = index.search(
        df.where("vec_id % 5 = 0"), calibration_queries=100, tile_rows=100
    ).cache()
    assert verify_and_compute_recall(result, vectors, range(0, 3000, 5)) >= 0.9
    assert (
        index.leaf_sizes.sum() == 3000
        and result.first().leaf_visits < len(index.leaf_sizes) / 4
    )
    assert [
        row.vec_id for row in result.where("query_id = 0").orderBy("rank").collect()
    ] == list(range(3, 33, 3))


def test_duplicate_rows_are_distributed_across_tiles_and_remain_candidates(
    spark, monkeypatch
):
    tiled_sides = []
    original_tiled = neighbours._tiled
    monkeypatch.setattr(
        neighbours,
        "_tiled",
        lambda *args: tiled_sides.append(original_tiled(*args)) or tiled_sides[-1],
    )
    df = create_small_df(spark, [(0, [3.0, 4.0]), *[(1, [3.0, 6.0])] * 2000], SCHEMA)
    actual = (
        NeighbourIndex.build(df).search(df.where("vec_id = 0"), tile_rows=100).collect()
    )
    assert sorted((row.rank, row.vec_id, row.score) for row in actual) == [
        (rank, 1, 2) for rank in range(1, 11)
    ]
    assert tiled_sides[0].count().agg(F.max("count")).first()[0] < 200


def test_returns_k_neighbours_when_leaf_contains_only_duplicates_of_query(spark):
    # Clusters are tight, so the other queries need only one leaf.
    rows = [(i, [1.0 + i % 12, 1.0]) for i in range(1, 361)] + [(0, [100.0, 1.0])] * 30
    df = create_small_df(spark, rows, SCHEMA)
    actual = (
        NeighbourIndex.build(df, leaf_rows=8)
        .search(df)
        .where("query_id = 0")
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score, row.leaf_visits) for row in actual] == [
        (vec_id, 88, 1) for vec_id in range(11, 120, 12)
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (10, [1e9, 1.0]),
        (11, [1e9, 2.0]),
        (11, [1e9, 2.0]),
        (12, [1e9, 0.0]),
    ]
    df = create_small_df(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 1.0]), *valid_rows], SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(["vector", "leaf", "score", "rank"], lit("extra"))
    )
    actual = (
        NeighbourIndex.build(df, leaf_rows=1)
        .search(df)
        .orderBy("query_id", "rank")
        .collect()
    )
    expected = [
        (10, 11, 1),
        (10, 11, 1),
        (10, 12, 1),
        (11, 10, 1),
        (11, 12, 2),
        (12, 10, 1),
        (12, 11, 2),
        (12, 11, 2),
    ]
    assert [(row.query_id, row.vec_id, row.score) for row in actual] == expected


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    df = create_small_df(spark, rows, SCHEMA)
    assert NeighbourIndex.build(df).search(df).collect() == []


@pytest.mark.parametrize("n_rows", [0, 400])
def test_saved_index_returns_same_results_after_scratch_cleanup(
    spark, tmp_path, n_rows
):
    df = create_small_df(
        spark, list(enumerate(make_clustered_vectors(n_rows).tolist())), SCHEMA
    )
    queries = df.where("vec_id % 20 = 0")
    with scratch_scope(spark):
        index = NeighbourIndex.build(df, leaf_rows=8, branching=4)
        index.save(str(tmp_path))
        expected = sorted(index.search(queries).collect())
    assert len(expected) == n_rows // 2
    assert (
        sorted(NeighbourIndex.load(spark, str(tmp_path)).search(queries).collect())
        == expected
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = make_clustered_vectors(500)
    tree = KMeansTree.fit(points, leaf_rows=8, branching=4, seed=0)
    assert np.bincount(tree.leaves_of(points)).max() <= 12
    for point, leaf in zip(points[:20], tree.leaves_of(points)):
        visit_order = list(tree.best_bins_first(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.n_leaves)
        )
