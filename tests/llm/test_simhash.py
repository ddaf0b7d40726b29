import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr

from slotcast.llm import jobs
from slotcast.llm.anchors import HammingCovering, find_near_duplicate_edges
from slotcast.llm.components import EDGE_SCHEMA, label_connected_components
from slotcast.llm.simhash import drop_near_duplicates
from slotcast.operators.lookup import BROADCAST_BUDGET_SETTING
from slotcast.sources.tables import create_small_df
from tests.helpers import settings
from tests.llm.made_up_texts import (
    collect_sorted,
    edge_case_and_sample_texts,
    generate_text,
    split_words,
    write_documents,
)


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(bits)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def flip_random_bits(rng, fingerprint, n_bits, among=64):
    return fingerprint ^ sum(2**bit for bit in rng.sample(range(among), n_bits))


def create_fingerprints_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return create_small_df(
        spark, list(enumerate(signed)), "label bigint, fingerprint bigint"
    )


def test_report_matches_all_pairs_comparison(spark, tmp_path):
    texts = edge_case_and_sample_texts() + [
        generate_text(9, 600) + generate_text(i, i) for i in range(40)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    actual = collect_sorted(
        jobs.near_duplicate_report(spark, write_documents(tmp_path, texts))
    )
    assert [row["fingerprint"] for row in actual] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row["component_id"] for row in actual] == brute_force_components(
        fingerprints, 3
    )
    assert len({row["component_id"] for row in actual}) < len(set(fingerprints))


@pytest.mark.parametrize("max_distance", [1, 3, 7])
def test_every_near_duplicate_pair_shares_a_home_anchor_of_either_member(
    spark, max_distance
):
    rng = random.Random(max_distance)
    originals = [rng.getrandbits(64) for _ in range(2000)]
    pairs = [
        fingerprint
        for original in originals
        for fingerprint in (original, flip_random_bits(rng, original, max_distance))
    ]
    replicated_df = HammingCovering.for_distance(max_distance).replicate(
        create_fingerprints_df(spark, pairs)
    )
    is_collision = expr("count(*) = 2 AND any(at_home) AS met")
    collisions_df = replicated_df.groupBy(expr("label div 2 AS pair"), "anchor").agg(
        is_collision
    )
    assert collisions_df.filter("met").select("pair").distinct().count() == len(
        originals
    )
    assert replicated_df.count() <= 32 * len(pairs)


def test_dense_cluster_is_tiled_without_losing_edges(spark):
    rng = random.Random(1)
    centre, chain = rng.getrandbits(64), [0]
    for _ in range(200):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([3] * 20 + [4])))
    fingerprints = list(
        {
            *chain,
            *(
                flip_random_bits(rng, centre, rng.randint(2, 7), among=30)
                for _ in range(1200)
            ),
        }
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 150}):
        edges_df = find_near_duplicate_edges(
            create_fingerprints_df(spark, fingerprints), 3, anchor_rows=128
        )
        actual = {
            node % 2**64: label
            for node, label in label_connected_components(edges_df).collect()
        }
    assert [
        actual.get(fingerprint, i) for i, fingerprint in enumerate(fingerprints)
    ] == brute_force_components(fingerprints, 3)


def test_labels_path_and_star_graphs_across_many_buckets(spark):
    edges = [(i, i + 1, 5000 - i) for i in range(1000)] + [
        (-1, -i, i) for i in range(2, 1500)
    ]
    actual = dict(
        label_connected_components(
            create_small_df(spark, edges, EDGE_SCHEMA), links_per_bucket=100
        ).collect()
    )
    assert actual == {node: 2 if node < 0 else 4001 for node in range(-1499, 1001)}


@pytest.mark.parametrize("broadcast_budget", [0, 2**20])
def test_deduplication_keeps_one_row_per_group(spark, broadcast_budget):
    first, second, third = (generate_text(i, 2000) for i in range(3))
    expected = [(None, first), (1, first), (2, second), (4, third)]
    duplicates = [
        (2, second),
        (3, f"{first} more"),
        (4, first),
        *((doc_id, second) for doc_id in range(10, 60)),
    ]
    with settings(spark, {BROADCAST_BUDGET_SETTING: broadcast_budget}):
        deduplicated_df = drop_near_duplicates(
            create_small_df(spark, duplicates + expected, "doc_id bigint, text string")
        )
        assert deduplicated_df.orderBy("doc_id").collect() == expected
