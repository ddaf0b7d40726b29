import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm import jobs
from slotcast.llm.packing import (
    ContextTiers,
    attention_cost,
    pack_sequences,
    explode_pieces,
)
from tests import helpers
from tests.llm.made_up_texts import (
    create_documents_df,
    load_reference_tokenizer,
    edge_case_and_sample_texts,
    generate_text,
    write_documents,
)

TOKENIZER = "byte_bpe_50k.json"
SMALL_WINDOWS = [(64,), (8, 64), (8, 16, 32, 64)]


def assert_contiguous(spans):
    """Assert that the ``(start, length)`` spans are contiguous from 0 and return the end offset."""
    starts, lengths = zip(*sorted(spans))
    *expected_starts, end = accumulate(lengths, initial=0)
    assert list(starts) == expected_starts and min(lengths) > 0
    return end


def test_packs_each_token_once_with_at_most_one_partial_sequence(spark, tmp_path):
    texts = edge_case_and_sample_texts()
    tokenizer = load_reference_tokenizer(TOKENIZER)
    token_ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts
    ]
    spans_by_document = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in jobs.packing_manifest(
        spark, write_documents(tmp_path, texts)
    ).collect():
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length].tobytes()
        )
        spans_by_document[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id, piece.window].append(
            (piece.offset, piece.length)
        )
    assert [assert_contiguous(spans_by_document[i]) for i in range(len(texts))] == list(
        map(len, token_ids)
    )
    gaps = sorted(
        window - assert_contiguous(spans)
        for (_, window), spans in spans_by_sequence.items()
    )
    assert set(gaps[:-1]) == {0} and {window for _, window in spans_by_sequence} >= {
        512,
        1024,
        2048,
    }


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 150), max_size=60),
    st.sampled_from(SMALL_WINDOWS),
    st.integers(0, 3),
)
def test_packs_arbitrary_lengths_losslessly_into_balanced_steps(
    lengths, windows, max_gap
):
    spans = defaultdict(list)
    costs = defaultdict(list)
    gaps = []
    for window, sequences in ContextTiers(windows, 128, max_gap).steps(lengths):
        assert 0 < len(sequences) * window <= 128
        for sequence in sequences:
            gaps.append(window - sum(piece.length for piece in sequence))
            costs[window].append(attention_cost(sequence))
            for piece in sequence:
                spans[piece.document].append((piece.start, piece.length))
    assert [assert_contiguous(spans[i]) for i in range(len(lengths))] == lengths
    assert min(gaps, default=0) >= 0 and sum(gap > max_gap for gap in gaps) <= 1
    assert all(
        tier_costs == sorted(tier_costs, reverse=True) for tier_costs in costs.values()
    )


def test_fills_long_windows_from_shorter_tiers_without_unnecessary_splits():
    steps = ContextTiers((4, 16), 32).steps([13, 3, 9, 7, 2, 2])
    actual = [
        (window, [[piece.document for piece in sequence] for sequence in sequences])
        for window, sequences in steps
    ]
    assert actual == [(16, [[0, 1], [2, 3]]), (4, [[5, 4]])]


def test_multi_pool_packing_is_independent_of_input_partitioning(spark):
    texts = [generate_text(i, i) for i in range(150)]
    first, second = (
        sorted(
            pack_sequences(
                create_documents_df(spark, texts, n_partitions),
                TOKENIZER,
                1,
                pool_bytes=20_000,
            ).collect()
        )
        for n_partitions in (1, 5)
    )
    assert first == second and len({row.sequence_id for row in first}) == len(first)
    assert len({row.sequence_id >> 32 for row in first}) > 3


def test_packing_plan_has_single_shuffle(spark):
    assert (
        helpers.get_physical_plan(
            jobs.packing_manifest(spark, helpers.get_sample_dir("sf0.001"))
        ).count("Exchange")
        == 1
    )


def test_oversized_pool_of_duplicate_rows_is_packed_in_batches(spark):
    duplicates_df = spark.range(2000).selectExpr(
        "7 AS doc_id", "'the same text' AS text"
    )
    with helpers.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        pieces = explode_pieces(
            pack_sequences(duplicates_df, TOKENIZER, 1, pool_bytes=20_000)
        ).toPandas()
    assert (
        pieces.length.sum() == 8000
        and not pieces.duplicated(["sequence_id", "offset"]).any()
    )
    assert pieces.step_id.nunique() > 3


def test_hot_key_is_distributed_across_pools(spark):
    skewed_df = spark.range(0, 6000, 1, 12).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id", "'the same text' AS text"
    )
    pieces = explode_pieces(
        pack_sequences(skewed_df, TOKENIZER, 1, pool_bytes=20_000)
    ).toPandas()
    assert (
        pieces.length.sum() == 24_000
        and not pieces.duplicated(["sequence_id", "offset"]).any()
    )
    duplicates = pieces[pieces.doc_id.isna()]
    assert (
        duplicates.length.sum() == 8000
        and duplicates.groupby(duplicates.sequence_id // 2**32).length.sum().max()
        < 2500
    )


@pytest.mark.parametrize("arguments", [((),), ((8, 4),), ((8,), 4), ((8,), 8, 8)])
def test_rejects_invalid_tiers(arguments):
    with pytest.raises(ValueError, match="window"):
        ContextTiers(*arguments)
