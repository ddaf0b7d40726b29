"""Tokenizer definitions (``tokenizer.json`` files), and encoding each distinct stretch of text only once.

Token ids are held as binary values of little-endian unsigned 32-bit integers, as training code maps them:
``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from slotcast.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    to_byte_buffers,
    to_list,
)
from slotcast.sources.storage import read_json

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_DEFINITION_BYTES = 64 * 2**20
CACHE_BYTES = 12 * 2**20

_WORDS_PER_TEXT = 100

# Puts every kind of character next to a space, to detect whether splitting at spaces changes the tokenization.
_PROBE_TEXT = "It 's of the 12 3rd ,  a ; ! b\n c \n\td\u00a0 e \u0301 Été ΣΣ 中 文 .  "


def broadcast_tokenizer(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition to the executors.

    ``tokenizer`` is a URI that Spark can read, a local path, or a file name in ``$TOKENIZER_DIR``.
    """
    if "://" in tokenizer:
        definition = json.dumps(read_json(spark, tokenizer))
    else:
        path = Path(tokenizer)
        definition = (
            path if path.exists() else os.environ.get("TOKENIZER_DIR", "") / path
        ).read_text("utf-8")
    if len(definition) > MAX_DEFINITION_BYTES:
        raise ValueError(f"{tokenizer} is too large for a tokenizer definition.")
    return spark.sparkContext.broadcast(definition)


class CachingEncoder:
    """Encoder that splits texts into chunks before spaces and keeps each chunk's token IDs in a bounded cache.

    ``encode_chunks`` maps texts to token IDs. If tokenization depends on context across spaces, or any of the
    ``added_tokens`` can match across one, texts are encoded whole instead.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], pa.Array],
        added_tokens: Sequence[dict],
    ):
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())
        self._reused = np.zeros(0, bool)
        probe = pa.array([_PROBE_TEXT])
        chunked_ids = b"".join(
            to_list(encode_chunks(_split_before_spaces(probe)[0].cast(pa.string())))
        )
        tokens_span_spaces = any(
            " " in token["content"] or token["rstrip"] for token in added_tokens
        )
        self._may_cut = not tokens_span_spaces and [chunked_ids] == to_list(
            encode_chunks(probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs for each text."""
        if not self._may_cut:
            return self._encode_chunks(texts)
        chunks, first_chunk_indices = _split_before_spaces(texts)
        dict_encoded = chunks.dictionary_encode()
        data, offsets = to_byte_buffers(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return from_byte_buffers(data, offsets[first_chunk_indices])

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        # When the cache is full, evict the chunks that have had no hits since the last eviction.
        while self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._chunks, self._ids = self._chunks.filter(
                self._reused
            ), self._ids.filter(self._reused)
            self._reused = np.zeros(len(self._chunks), bool)
        cache_indices = (
            pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        is_miss = cache_indices < 0
        self._reused[cache_indices[~is_miss]] = True
        new_chunks = chunks.filter(is_miss)
        cache_indices[is_miss] = len(self._chunks) + np.arange(len(new_chunks))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(new_chunks.cast(pa.string()))]
        )
        self._chunks, self._reused = pa.concat_arrays(
            [self._chunks, new_chunks]
        ), np.pad(self._reused, (0, len(new_chunks)))
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> CachingEncoder:
    """Build an encoder backed by the ``tokenizers`` library. Each Python worker reuses it and its cache across tasks."""
    # Spark runs one task per core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = config["pre_tokenizer"] or {}
    # A plain byte-level tokenizer is lossless and represents each byte as one character.
    is_plain_byte_level = (
        pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
    )
    added_first_chars = "".join(
        rf"\x{{{ord(token['content'][0]):x}}}" for token in config["added_tokens"]
    )
    word_pattern = rf"^ [^\x00{added_first_chars}]*[^\pZ\p{{Cc}}{added_first_chars}]$"
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    token_byte_lengths = np.array(
        [len(tokenizer.id_to_token(token_id) or "") for token_id in range(vocab_size)]
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                to_list(texts), add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return from_byte_buffers(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
        )

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        """Concatenate words to amortize the library's per-text overhead, then split the token IDs by byte length."""
        is_word = pc.match_substring_regex(chunks, word_pattern).to_numpy(
            zero_copy_only=False
        )
        data, offsets = to_byte_buffers(chunks.filter(is_word))
        concatenated = from_byte_buffers(
            data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1])
        ).cast(pa.string())
        ids = to_byte_buffers(encode(concatenated))[0].view(TOKEN_ID_DTYPE)
        ids_per_word = from_byte_buffers(
            ids,
            np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets)
            * TOKEN_ID_DTYPE.itemsize,
        )
        indices = (
            np.where(
                is_word, np.cumsum(is_word), len(ids_per_word) + np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays([ids_per_word, encode(chunks.filter(~is_word))]).take(
            indices
        )

    return CachingEncoder(
        encode_chunks if is_plain_byte_level else encode, config["added_tokens"]
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts and the index of each text's first chunk. Whitespace runs are never split."""
    data, offsets = to_byte_buffers(texts)
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    lead_byte = data[spaces - 3]
    follows_whitespace = (
        (data[spaces - 1] <= 0x20)
        | (data[spaces - 2] == 0xC2)
        | (lead_byte >= 0xE1) & (lead_byte <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~follows_whitespace]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
