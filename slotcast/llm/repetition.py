"""Repetition-based quality filters: measure how much of a document consists of duplicate word n-grams and lines.

Each word is encoded as a 64-bit integer, and a rolling hash extends the n-gram at each position one word at a time.
A repeated n-gram must have a repeated prefix, so each length only sorts the candidates left by the previous one.
The hash collision rate is about 1 in 10^14 n-grams. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from slotcast.llm.arrays import (
    TextSegments,
    lengths_to_offsets,
    to_byte_buffers,
    splitmix64,
    safe_ratio,
    to_struct,
)
from slotcast.llm.columns import unique_column_name, sanitize_text, with_struct_fields
from slotcast.llm.workers import map_slices

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_HASH_BASE = np.uint64(0x100000001B3)
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the repetition filter.

    Coverage is the fraction of characters in the second and later occurrences of an n-gram or line. Short
    n-grams recur naturally in any long text, so their thresholds are higher.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.5, 5: 0.25, 7: 0.2, 10: 0.18}
    )

    def __post_init__(self) -> None:
        if any(length < 1 for length in self.max_ngram_coverage):
            raise ValueError("An n-gram has at least one word.")


def check_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in 8-word windows that occur at least twice, including the first occurrence.
    - ``line_coverage``, and ``ngram_<n>_coverage`` for each n-gram length in the rules.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``kept``: ``base_failed`` is false and no coverage exceeds its threshold.

    Null text is treated as empty: all metrics are 0 and it fails the minimum word count. Text is never truncated.
    Rows are evaluated independently, including duplicates, and thresholds are inclusive. Other columns pass
    through unchanged unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(documents, _build_report_column(documents, rules, text))


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``check_repetition``, with their original columns."""
    report_col = unique_column_name(documents, "report")
    return (
        documents.withColumn(report_col, _build_report_column(documents, rules, text))
        .filter(col(report_col)["kept"])
        .drop(report_col)
    )


def find_repeated_ngrams(
    words: TextSegments, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the start indices of its repeated n-grams, with and without first occurrences."""
    word_hashes = splitmix64(words.codes)
    starts = np.arange(len(word_hashes))
    remaining_words = lengths_to_offsets(words.counts)[words.text_of + 1] - starts
    hashes = np.zeros(len(word_hashes), np.uint64)
    for length in range(1, max(lengths) + 1):
        in_bounds = remaining_words[starts] >= length
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + length - 1]
        if length in lengths:
            is_duplicate = _flag_all_duplicates(hashes)
            starts = starts[is_duplicate]
            hashes = hashes[is_duplicate]
            yield length, starts, starts[flag_repeat_occurrences(hashes)]


def ngram_coverage_mask(
    words: TextSegments, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the given n-grams."""
    mask = np.zeros(len(words.text_of), bool)
    for offset in range(length):
        mask[starts + offset] = True
    return mask


def char_coverage(segments: TextSegments, mask: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's segment characters that belong to segments selected by ``mask``."""
    return safe_ratio(
        segments.total(segments.chars * mask), segments.total(segments.chars)
    )


def flag_repeat_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a key except the first."""
    mask = np.ones(len(keys), bool)
    mask[np.unique(keys, return_index=True)[1]] = False
    return mask


def _flag_all_duplicates(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    equals_next = np.flatnonzero(np.diff(keys[order]) == 0)
    mask = np.zeros(len(keys), bool)
    mask[order[equals_next]] = mask[order[equals_next + 1]] = True
    return mask


def _build_report_column(
    documents: DataFrame, rules: RepetitionRules, text: str
) -> Column:
    fields = [
        *(f"{name} bigint" for name in _COUNT_FIELDS),
        "base_failed boolean",
        "kept boolean",
        "line_coverage double",
        *(
            f"ngram_{length}_coverage double"
            for length in sorted(rules.max_ngram_coverage)
        ),
    ]
    return map_slices(
        documents.sparkSession,
        sanitize_text(text),
        partial(_evaluate_rules, rules),
        ", ".join(fields),
    )


def _evaluate_rules(rules: RepetitionRules, texts: pa.Array) -> pa.StructArray:
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    duplicate_lines = flag_repeat_occurrences(lines.codes)
    coverages = {"line_coverage": char_coverage(lines, duplicate_lines)}
    within_limits = coverages["line_coverage"] <= rules.max_line_coverage
    for length, starts, repeat_starts in find_repeated_ngrams(
        words, {REPEAT_WINDOW_WORDS, *rules.max_ngram_coverage}
    ):
        if length == REPEAT_WINDOW_WORDS:
            n_repeat_words = words.total(ngram_coverage_mask(words, starts, length))
        if length in rules.max_ngram_coverage:
            coverage = coverages[f"ngram_{length}_coverage"] = char_coverage(
                words, ngram_coverage_mask(words, repeat_starts, length)
            )
            within_limits &= coverage <= rules.max_ngram_coverage[length]

    data, offsets = to_byte_buffers(texts)
    n_symbols = np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets))
    counts = (
        words.counts,
        words.total(words.chars),
        n_symbols,
        lines.total(duplicate_lines),
        n_repeat_words,
    )
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    flags = {"base_failed": base_failed, "kept": within_limits & ~base_failed}
    return to_struct(dict(zip(_COUNT_FIELDS, counts, strict=True)) | flags | coverages)
