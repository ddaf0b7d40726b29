import hashlib
import json
import random
from functools import cache
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotcast.llm import bpe, jobs, tokenizer_files
from slotcast.llm.arrays import run_starts
from slotcast.sources.tables import create_small_df
from tests.llm.made_up_texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    load_reference_tokenizer,
    edge_case_and_sample_texts,
    generate_text,
    write_documents,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\u00a0\u0085\u2003\u3000\u0301",
        "  ",
        "'s",
        "a",
        "Σ",
        "!",
        "7",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


@cache
def both(name):
    library = load_reference_tokenizer(name)
    return bpe.Codec(library.to_str()), library


def assert_matches_reference(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    wanted = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()] == wanted
    assert codec.decode(encoded).to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in wanted
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_the_digests_equal_those_of_the_library(spark, tmp_path, name):
    texts = edge_case_and_sample_texts()
    library = load_reference_tokenizer(name)
    found = collect_sorted(
        jobs.encoding_digests(spark, write_documents(tmp_path, texts), name)
    )
    for row, text in zip(found, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        outputs = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        assert list(row.values())[1:] == [
            len(ids),
            *(hashlib.sha256(output).hexdigest() for output in outputs),
        ]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_any_unicode_text_is_coded_as_by_the_library(name, texts):
    assert_matches_reference(*both(name), texts)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoding_in_cached_chunks_with_the_library_changes_no_id(name):
    library = load_reference_tokenizer(name)
    encoder = tokenizer_files.library_encoder(library.to_str())

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def check(texts):
        found = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert found == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check()


def test_one_very_long_word_and_a_cache_that_keeps_overflowing(monkeypatch):
    monkeypatch.setattr(tokenizer_files, "CACHE_BYTES", 1000)
    for seed in range(2):
        assert_matches_reference(
            *both(TOKENIZERS[1]),
            [
                generate_text(seed, 500),
                "".join(filter(str.isalpha, generate_text(seed, 5000))),
            ],
        )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_an_unbroken_text_is_cut_into_parts_that_merge_side_by_side(monkeypatch, name):
    codec, library = both(name)
    rng, rounds = random.Random(3), []
    known_words = sorted(
        token for token in library.get_vocab() if token.isascii() and token.isalpha()
    )
    texts = [
        "".join(rng.choices(units, k=20_000))
        for units in (known_words, "acgt", "中文字国人大", ["a", "ab"])
    ]
    monkeypatch.setattr(
        bpe, "run_starts", lambda parts: rounds.append(len(parts)) or run_starts(parts)
    )
    assert_matches_reference(codec, library, texts)
    assert sum(rounds) < 200 * rounds[0]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text("aeinrst'é1", max_size=60), min_size=1, max_size=5))
def test_cutting_in_every_round_changes_no_id(texts):
    with mock.patch.multiple(bpe, _ROUNDS_BETWEEN_CUTS=1, _SYMBOLS_WORTH_CUTTING=0):
        for name in TOKENIZERS:
            assert_matches_reference(*both(name), texts)


def test_a_tokenizer_that_looks_across_spaces_gets_whole_texts():
    config = json.loads(load_reference_tokenizer(TOKENIZERS[0]).to_str())
    config["pre_tokenizer"] = config["pre_tokenizer"]["pretokenizers"][1]
    assert_matches_reference(
        bpe.Codec(json.dumps(config)),
        Tokenizer.from_str(json.dumps(config)),
        ["all of this is one word"],
    )


def test_byte_level_decoding_restores_every_text(spark):
    restored = bpe.decode(
        bpe.encode(create_documents_df(spark, EDGE_CASE_TEXTS), TOKENIZERS[1]).drop(
            "text"
        ),
        TOKENIZERS[1],
    )
    assert [row["decoded"] for row in collect_sorted(restored)] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_null_unknown_and_broken_off_ids_decode_as_in_the_library(spark, tmp_path):
    library = load_reference_tokenizer(TOKENIZERS[1])
    library.save(str(tmp_path / "tokenizer.json"))
    ids = [64, 2**31, library.encode("🚧").ids[0]]
    rows = create_small_df(
        spark,
        [(0, None), (1, np.array(ids, "<u4").tobytes())],
        "doc_id bigint, token_ids binary",
    )
    decoded = bpe.decode(rows, (tmp_path / "tokenizer.json").as_uri())
    assert [row["decoded"] for row in collect_sorted(decoded)] == [
        "",
        library.decode(ids),
    ]


def test_definitions_that_would_be_coded_wrongly_are_refused():
    config = json.loads(load_reference_tokenizer(TOKENIZERS[1]).to_str())
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.Codec(
            json.dumps({**config, "model": {**config["model"], "byte_fallback": True}})
        )
    with pytest.raises(ValueError, match="rank after"):
        bpe.MergeTable(np.array([(2, 0, 3), (0, 1, 2)]))
