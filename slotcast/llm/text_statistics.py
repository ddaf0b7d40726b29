"""Document-level features for the text quality model, independent of any vocabulary or language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from slotcast.llm.arrays import TextSegments, to_byte_buffers, safe_ratio
from slotcast.llm.repetition import (
    char_coverage,
    ngram_coverage_mask,
    find_repeated_ngrams,
    flag_repeat_occurrences,
)

# Each character class yields one feature: the fraction of a text's bytes in that class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHARACTER_CLASS_MASK = np.column_stack(
    [np.isin(np.arange(256), list(chars.encode())) for chars in _CHARACTER_CLASSES]
)
_SHORT_WORD_CHARS = 3
_PHRASE_WORDS = 4


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of finite values per text. An empty text gives all zeros.

    Ratios are square-root transformed to spread out small values, where most of the variation between texts lies.
    """
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    byte_ratios = _character_class_ratios(texts)
    n_distinct, max_word_counts = _word_frequency_stats(words)
    ((_, _, repeat_starts),) = find_repeated_ngrams(words, [_PHRASE_WORDS])
    length_features = [
        words.counts,
        safe_ratio(words.total(words.chars), words.counts),
        safe_ratio(words.counts, lines.counts),
    ]
    ratio_features = [
        *(byte_ratios @ _CHARACTER_CLASS_MASK).T,
        safe_ratio(words.total(words.chars <= _SHORT_WORD_CHARS), words.counts),
        safe_ratio(words.total(np.diff(words.codes, prepend=-1) == 0), words.counts),
        safe_ratio(n_distinct, words.counts),
        safe_ratio(max_word_counts, words.counts),
        char_coverage(words, ngram_coverage_mask(words, repeat_starts, _PHRASE_WORDS)),
        char_coverage(lines, flag_repeat_occurrences(lines.codes)),
    ]
    entropy = -(byte_ratios * np.log2(np.where(byte_ratios > 0, byte_ratios, 1))).sum(
        axis=1
    )
    return np.column_stack(
        [*np.log1p(length_features), *np.sqrt(ratio_features), entropy]
    )


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffers(texts)
    counts = [
        np.bincount(data[start:stop], minlength=256)
        for start, stop in zip(offsets, offsets[1:])
    ]
    return safe_ratio(np.array(counts), np.diff(offsets)[:, None])


def _word_frequency_stats(words: TextSegments) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct words and the count of the most frequent word for each text."""
    codes, counts = np.unique(words.codes, return_counts=True)
    text_indices = codes >> 32
    max_word_counts = np.zeros(words.n_texts, np.int64)
    np.maximum.at(max_word_counts, text_indices, counts)
    return np.bincount(text_indices, minlength=words.n_texts), max_word_counts
