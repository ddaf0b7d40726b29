"""Byte-pair encoding (BPE) and decoding of DataFrames, using vectorized merge rounds in NumPy.

The symbols of a batch of words are stored in one flat array. Adjacent pairs are ranked by binary search over the
sorted pair keys, and in each round every word merges its lowest-ranked pair. The ``tokenizers`` library is used
only for normalization and pre-tokenization, which depend on its Unicode tables. No shuffle is needed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from slotcast.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    to_byte_buffers,
    run_starts,
    to_list,
    to_struct,
)
from slotcast.llm.columns import named, sanitize_text, with_struct_fields
from slotcast.llm.tokenizer_files import (
    TOKEN_ID_DTYPE,
    CachingEncoder,
    broadcast_tokenizer,
)
from slotcast.llm.workers import map_slices

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Typical words finish in fewer rounds; the rest are split at boundaries that no merge can cross.
_ROUNDS_BETWEEN_CUTS = 32
_SYMBOLS_WORTH_CUTTING = 256

# Bytes that map to themselves in byte-level vocabularies; the others map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
}


def encode(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (little-endian uint32) and ``n_tokens``, matching the output of the ``tokenizers`` library.

    Special tokens are not added, but any that appear in the text are encoded to their ids. Truncation and padding
    settings are ignored. Null or empty text yields no ids, and every row, including duplicates, is encoded
    independently. Other columns pass through unchanged unless an output column has the same name. Empty input
    gives empty output.
    """
    return _apply_codec(
        documents,
        tokenizer,
        sanitize_text(text),
        _encode_batch,
        "token_ids binary, n_tokens bigint",
    )


def decode(
    encoded: DataFrame, tokenizer: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, matching the output of the ``tokenizers`` library with special tokens kept.

    Null decodes to an empty string, and out-of-vocabulary ids are skipped. Rows and other columns are handled as
    in ``encode``.
    """
    return _apply_codec(
        encoded,
        tokenizer,
        coalesce(named(token_ids), lit(b"")),
        _decode_batch,
        "decoded string",
    )


def round_trip(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single pass, to check where a tokenizer is lossy."""
    schema = "token_ids binary, n_tokens bigint, decoded string"
    return _apply_codec(
        documents, tokenizer, sanitize_text(text), _round_trip_batch, schema
    )


class MergeTable:
    """BPE merge rules, given as ``(left, right, merged)`` token id rows in rank order."""

    def __init__(self, merges: np.ndarray):
        self._merges = merges
        left, right, self._merged = merges.T
        self._no_merge = len(merges)
        last_merge_rank = np.full(merges.max(initial=0) + 1, -1)
        last_merge_rank[self._merged] = np.arange(len(merges))
        # Merging all occurrences of a pair in one round is only correct if merges rank after their inputs.
        if (
            np.maximum(last_merge_rank[left], last_merge_rank[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "Every merge must rank after those that make its two parts."
            )
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until no mergeable pair remains; return the tokens and their word ids.

        ``word_ids`` must be sorted ascending. A very long word would need a round for nearly every rank, so it is
        periodically split into independent segments that can merge in the same round.
        """
        # A segment's id is its start index, which reserves one id per symbol for later splits.
        symbols = symbols.copy()
        segment_ids = _last_flagged_index(np.diff(word_ids, prepend=-1) != 0)
        finished = [(symbols[:0], segment_ids[:0])]
        ranks = self._pair_ranks(symbols, segment_ids, np.arange(len(symbols)))
        while len(symbols):
            if len(finished) % _ROUNDS_BETWEEN_CUTS == 0:
                segment_ids = self._cut_apart(symbols, segment_ids)
            starts = run_starts(segment_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks < self._no_merge
            finished.append((symbols[~is_active], segment_ids[~is_active]))

            left_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge every other pair from the start of the run.
            run_start = np.maximum.accumulate(
                np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
            )
            left_idx = left_idx[(left_idx - run_start) % 2 == 0]
            symbols[left_idx], ranks[left_idx], is_active[left_idx + 1] = (
                self._merged[ranks[left_idx]],
                -1,
                False,
            )
            symbols = symbols[is_active]
            segment_ids = segment_ids[is_active]
            ranks = ranks[is_active]

            merged_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[changed_idx] = self._pair_ranks(symbols, segment_ids, changed_idx)
        tokens, segment_ids = map(np.concatenate, zip(*finished, strict=True))
        order = np.argsort(segment_ids, kind="stable")
        return tokens[order], word_ids[segment_ids[order]]

    @cached_property
    def _joinable(self) -> np.ndarray:
        """The sorted keys of all adjacent pairs that a merge can join, either directly or after other merges."""
        prefixes: dict[int, set[int]] = {}
        suffixes: dict[int, set[int]] = {}
        keys = [self._keys[-1]]
        for left, right, merged in self._merges.tolist():
            keys += [
                last << 32 | first
                for last in suffixes.get(left, [left])
                for first in prefixes.get(right, [right])
            ]
            prefixes.setdefault(merged, {merged}).update(prefixes.get(left, [left]))
            suffixes.setdefault(merged, {merged}).update(suffixes.get(right, [right]))
        return np.unique(keys)

    def _cut_apart(self, symbols: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        """Split segments between adjacent symbols that can never merge, unless all segments are already short."""
        positions = np.arange(len(symbols))
        old_starts = _last_flagged_index(np.diff(segment_ids, prepend=-1) != 0)
        if (positions - old_starts).max() < _SYMBOLS_WORTH_CUTTING:
            return segment_ids
        keys = np.roll(symbols, 1).astype(np.int64) << 32 | symbols
        is_boundary = self._joinable[np.searchsorted(self._joinable, keys)] != keys
        return segment_ids + np.maximum(
            _last_flagged_index(is_boundary) - old_starts, 0
        )

    def _pair_ranks(
        self, symbols: np.ndarray, segment_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        key_idx = np.searchsorted(self._keys, keys)
        is_pair = (
            (self._keys[key_idx] == keys)
            & (left_idx < right_idx)
            & (segment_ids[left_idx] == segment_ids[right_idx])
        )
        return np.where(is_pair, self._ranks[key_idx], self._no_merge).astype(np.int32)


class Codec:
    """Encodes and decodes arrays of texts with one tokenizer definition."""

    def __init__(self, definition: str):
        config = _validate_config(json.loads(definition))
        model = config["model"]
        added_tokens = config["added_tokens"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))

        # Map each code point to its (word-internal, word-final) ids; the last row is a sentinel for unknown characters.
        alphabet = [
            token[0] for token in vocabulary if token and token[1:] in ("", suffix)
        ]
        self._symbols = np.full((ord(max(alphabet)) + 2, 2), -1, np.int32)
        for char in alphabet:
            self._symbols[ord(char)] = vocabulary.get(char, -1), vocabulary.get(
                char + suffix, -1
            )

        minimal_config = {
            **config,
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalizer = preprocessor.normalizer
        self._pre_tokenizer = preprocessor.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        self._encoder = CachingEncoder(self._encode_chunks, added_tokens)

        # Without a decoder, the library joins the raw token strings with spaces.
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | self._added).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to packed token ids."""
        return self._encoder.encode(texts)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        data, offsets = to_byte_buffers(token_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("Token ids are four bytes each.")
        tokens = self._spellings.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._spellings) - 1)
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        ).astype(np.int32)
        token_lists = pa.ListArray.from_arrays(
            valid_offsets[offsets // TOKEN_ID_DTYPE.itemsize], tokens.drop_null()
        )
        joined = to_list(pc.binary_join(token_lists, self._separator))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        words: list[str] = []
        added_positions = []
        added_ids = []
        chunk_offsets = [0]
        for chunk in to_list(chunks):
            for i, piece in enumerate(self._added_pattern.split(chunk)):
                if i % 2:
                    added_positions.append(len(words))
                    added_ids.append(self._added[piece])
                    words.append(piece[0])
                elif piece:
                    words.extend(self._words(piece))
            chunk_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.cumsum(lengths) - 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").clip(
            max=len(self._symbols) - 1
        )
        symbols = self._symbols[code_points, 0]
        symbols[word_ends] = self._symbols[code_points[word_ends], 1]
        # Each added token is represented as a single-symbol word.
        symbols[word_ends[added_positions]] = added_ids
        in_vocab = symbols >= 0
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        tokens, word_ids = self._merges.apply(symbols[in_vocab], word_ids[in_vocab])
        return from_byte_buffers(
            tokens.astype(TOKEN_ID_DTYPE),
            np.searchsorted(word_ids, chunk_offsets) * TOKEN_ID_DTYPE.itemsize,
        )

    def _words(self, text: str) -> Iterator[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        pre_tokens = (
            [(text, None)]
            if self._pre_tokenizer is None
            else self._pre_tokenizer.pre_tokenize_str(text)
        )
        return (word for word, _ in pre_tokens if word)


def _last_flagged_index(flags: np.ndarray) -> np.ndarray:
    """Return the index of the last true flag at or before each position, or 0 if there is none."""
    return np.maximum.accumulate(
        np.where(flags, np.arange(len(flags), dtype=np.int32), 0)
    )


def _validate_config(config: dict) -> dict:
    """Return the tokenizer config, or raise ``ValueError`` if it uses features that ``Codec`` does not support."""
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in config["added_tokens"])
    ]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}."
        )
    return config


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


@lru_cache(maxsize=1)
def _get_cached_codec(definition: str) -> Codec:
    """Return the Python worker's codec, which is reused across tasks along with its encoding cache."""
    return Codec(definition)


def _apply_codec(
    df: DataFrame, tokenizer: str, input_col: Column, batch_fn: Callable, schema: str
) -> DataFrame:
    definition = broadcast_tokenizer(df.sparkSession, tokenizer)
    _validate_config(json.loads(definition.value))

    def process_batch(batch: pa.Array) -> pa.Array:
        return to_struct(batch_fn(_get_cached_codec(definition.value), batch))

    return with_struct_fields(
        df, map_slices(df.sparkSession, input_col, process_batch, schema)
    )


def _encode_batch(codec: Codec, texts: pa.Array) -> dict:
    token_ids = codec.encode(texts)
    return {
        "token_ids": token_ids,
        "n_tokens": np.diff(to_byte_buffers(token_ids)[1]) // TOKEN_ID_DTYPE.itemsize,
    }


def _decode_batch(codec: Codec, token_ids: pa.Array) -> dict:
    return {"decoded": codec.decode(token_ids)}


def _round_trip_batch(codec: Codec, texts: pa.Array) -> dict:
    encoded = _encode_batch(codec, texts)
    return encoded | _decode_batch(codec, encoded["token_ids"])
