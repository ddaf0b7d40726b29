import random
from collections import defaultdict

import pytest

from slotcast.llm import jobs
from slotcast.llm.repetition import RepetitionRules, check_repetition
from tests.helpers import get_sample_dir
from tests.llm.made_up_texts import (
    create_documents_df,
    collect_sorted,
    edge_case_and_sample_texts,
    read_sample_rows,
    split_words,
    write_documents,
)


def find_repeated_positions(words, ngram_size, skip):
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - ngram_size + 1):
        starts_by_ngram[tuple(words[start : start + ngram_size])].append(start)
    return {
        start + i
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts[skip:]
        for i in range(ngram_size)
    }


def brute_force(text, rules=RepetitionRules()):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = len("".join(words))
    line_chars = len("".join(lines))
    n_repeat_words = len(find_repeated_positions(words, 8, skip=0))
    line_coverage = (line_chars - len("".join(set(lines)))) / max(line_chars, 1)
    coverages = {
        length: sum(
            len(words[i]) for i in find_repeated_positions(words, length, skip=1)
        )
        / max(word_chars, 1)
        for length in rules.max_ngram_coverage
    }
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    within_ngram_limits = all(
        coverages[length] <= limit for length, limit in rules.max_ngram_coverage.items()
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed
        and within_ngram_limits
        and line_coverage <= rules.max_line_coverage,
        "line_coverage": line_coverage,
        **{f"ngram_{length}_coverage": value for length, value in coverages.items()},
    }


def test_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    texts = edge_case_and_sample_texts() + [
        "".join(rng.choices(["a ", "bé ", "a\n"], k=n_words)) for n_words in range(150)
    ]
    actual = collect_sorted(
        jobs.repetition_report(spark, write_documents(tmp_path, texts))
    )
    assert actual == [
        {"doc_id": doc_id, **brute_force(text)} for doc_id, text in enumerate(texts)
    ]


def test_rules_reject_independently_and_thresholds_are_inclusive(spark):
    def distinct_words(start, n_words):
        return " ".join(f"w{i:03}" for i in range(start, start + n_words))

    expected_by_text = {
        distinct_words(0, 19): (True, False),
        distinct_words(0, 20): (False, True),
        f"{distinct_words(0, 85)} {distinct_words(0, 15)}": (False, True),
        f"{distinct_words(0, 84)} {distinct_words(0, 16)}": (True, False),
        " ".join(
            f"{distinct_words(0, 6)} {distinct_words(100 + 4 * i, 4)}"
            for i in range(10)
        ): (False, False),
        "\n".join(
            f"click-here-to-read-more\n{distinct_words(9 * i, 9)}" for i in range(10)
        ): (False, False),
    }
    actual = collect_sorted(
        check_repetition(create_documents_df(spark, list(expected_by_text)))
    )
    assert [(row["base_failed"], row["kept"]) for row in actual] == list(
        expected_by_text.values()
    )


def test_coverage_rules_keep_high_quality_documents(spark):
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows("labels", "sf0.01")
        if row["quality"] == 1
    }
    report = (
        jobs.repetition_report(spark, get_sample_dir("sf0.01"))
        .where("NOT base_failed")
        .toPandas()
    )
    assert report[report.doc_id.isin(high_quality_ids)].kept.mean() > 0.99


def test_rejects_zero_length_ngram():
    with pytest.raises(ValueError, match="at least one word"):
        RepetitionRules(max_ngram_coverage={0: 0.5})
