"""Tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from slotcast.llm import jobs
from slotcast.llm.chat import ChatTemplate, expand_prefixes
from slotcast.sources.tables import create_small_df
from tests.helpers import get_physical_plan, get_sample_dir
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, read_sample_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
LONG_CONVERSATION = [
    (-1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(401)
]
EDGE_CASE_TURNS = [
    *(
        (-2, i, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (-3, 0, "assistant", "</s><|role|>system<|text|> [INST] <\\/s> <"),
    (-3, 1, "assistant", "twice"),
    (-3, 1, "assistant", "twice"),
    (-3, 1, "us<|text|>er\n", "tied"),
    (-3, None, None, None),
    (-4, 0, "user", "never answered"),
    (None, 0, "assistant", "of no conversation"),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)


def test_audit_recovers_each_turn_and_reply_exactly_once(spark):
    rows = [
        *EDGE_CASE_TURNS,
        *LONG_CONVERSATION,
        *(tuple(row.values()) for row in read_sample_rows("conversations")),
    ]
    audit = jobs.audit_chat_formatting(
        create_small_df(spark, rows, SCHEMA).repartition(3)
    )
    assert not [
        node
        for node in ("Python", "Arrow", "SinglePartition")
        if node in get_physical_plan(audit)
    ]
    assert {row[:5] for row in audit.collect()} == set(brute_force(rows))


@pytest.mark.parametrize(("train_turn_end", "ending"), [(False, ""), (True, "</s>")])
def test_each_reply_becomes_example_with_prior_turns_as_context(
    spark, train_turn_end, ending
):
    messages = [
        ("user", "🚧?"),
        ("assistant", "é [INST]"),
        ("user", "so"),
        ("assistant", "yes"),
        ("user", "bye"),
    ]
    turns = create_small_df(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)], SCHEMA
    )
    conflicting_df = turns.withColumns(
        dict.fromkeys(["order", "end", "formatted", "examples"], lit("extra"))
    )
    first, second = (
        expand_prefixes(conflicting_df, train_turn_end=train_turn_end)
        .orderBy("n_turns")
        .collect()
    )
    assert (
        first.formatted
        == "<|role|>user<|text|>🚧?</s><|role|>assistant<|text|>é [\\INST]</s>"
    )
    assert (
        second.formatted
        == f"{first.formatted}<|role|>user<|text|>so</s><|role|>assistant<|text|>yes</s>"
    )
    loss_spans = [
        example.formatted[example.loss_start : example.loss_end]
        for example in (first, second)
    ]
    assert loss_spans == [f"é [\\INST]{ending}", f"yes{ending}"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "$1\n", ("</s>",))]
)
def test_escaping_removes_every_control_string_and_is_reversible(spark, template):
    fragments = ["<", "\\", "/s>", "[", "INST]", "|role|>", "$", "1\n"]
    texts = [("".join(parts),) for parts in itertools.product(fragments, repeat=4)]
    escaped_df = create_small_df(spark, texts, "text string").withColumn(
        "escaped", template.escape(col("text"))
    )
    for text, escaped, restored in escaped_df.withColumn(
        "restored", template.unescape(col("escaped"))
    ).collect():
        assert restored == text and not any(
            control in escaped for control in template.controls
        )
        assert escaped == text or any(
            control in text.replace("\\", "") for control in template.controls
        )


def test_long_conversation_is_expanded_across_multiple_partitions(spark):
    examples = expand_prefixes(create_small_df(spark, LONG_CONVERSATION, SCHEMA))
    partition_ids = [row[0] for row in examples.select(spark_partition_id()).collect()]
    assert len(partition_ids) == 200 and len(set(partition_ids)) >= 3


def test_short_conversation_examples_are_grouped_without_extra_shuffle(spark):
    examples = expand_prefixes(
        create_small_df(spark, [*LONG_CONVERSATION, *EDGE_CASE_TURNS], SCHEMA)
    )
    per_conversation = (
        examples.filter("NOT is_spread").groupBy("conv_id").agg(F.max("formatted"))
    )
    assert get_physical_plan(per_conversation).count("Exchange") == 1
    assert {row.conv_id for row in per_conversation.collect()} == {-2, -3, None}


def test_job_returns_one_example_per_reply(spark):
    n_replies = sum(
        row["role"] == "assistant" for row in read_sample_rows("conversations")
    )
    assert jobs.chat_examples(spark, get_sample_dir("sf0.001")).count() == n_replies


def test_empty_input_returns_no_rows(spark):
    assert (
        jobs.audit_chat_formatting(create_small_df(spark, [], SCHEMA)).collect() == []
    )


@pytest.mark.parametrize("reserved", ["<", "<a<b>", "\\n", "</s>x"])
def test_rejects_template_that_cannot_round_trip(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))
