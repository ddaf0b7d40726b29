"""Test every document operator against empty input, null and duplicate keys, and column name conflicts."""

import pytest
from pyspark.sql.functions import lit

from slotcast.llm import (
    bpe,
    html_text,
    packing,
    repetition,
    secret_scan,
    sharding,
    simhash,
)
from slotcast.llm.quality import QualityModel
from slotcast.sources.tables import create_small_df
from tests.helpers import get_physical_plan
from tests.llm.made_up_texts import generate_text

ROWS = [
    (1, generate_text(1, 40)),
    (1, generate_text(1, 40)),
    (None, generate_text(2, 40)),
    (2, None),
    (3, ""),
    (None, None),
]
CONFLICTING_COLUMNS = """_record report score Size shard key row label fold pool range n_rows leading_text fingerprint kept
    secrets token_ids title kept_0 _table_hash _salt odd.`name""".split()


def fit_quality_model(df):
    return QualityModel.fit(
        df,
        create_small_df(
            df.sparkSession, [(1, 1), (3, 0)], "doc_id bigint, quality int"
        ),
    )


# Each operator, paired with its expected output row count for ``ROWS``.
OPERATORS = {
    "shards": (lambda df: sharding.assign_shards(df, 3), 6),
    "repetition report": (repetition.check_repetition, 6),
    "repetition filter": (repetition.drop_repetitive, 3),
    "quality scores": (lambda df: fit_quality_model(df).score(df), 6),
    "secret scan": (secret_scan.scan_secrets, 6),
    "redaction": (secret_scan.redact_secrets, 6),
    "round trip": (lambda df: bpe.round_trip(df, "byte_bpe_50k.json"), 6),
    "html": (lambda df: html_text.extract_text(df, "text"), 6),
    "packing": (
        lambda df: packing.explode_pieces(
            packing.pack_sequences(df, "byte_bpe_50k.json", 1)
        ).filter("start = 0"),
        6,
    ),
    "near duplicates": (simhash.drop_near_duplicates, 4),
}
FILTERS = ("repetition filter", "redaction", "near duplicates")
ROW_WISE_OPERATORS = (
    "repetition report",
    "repetition filter",
    "secret scan",
    "redaction",
    "round trip",
    "html",
)


def table(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string")


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name][0](table(spark, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_and_column_name_conflicts(spark, name):
    operator, expected_count = OPERATORS[name]
    input_df = table(spark, ROWS).select(
        "*", *(lit("extra").alias(column) for column in CONFLICTING_COLUMNS)
    )
    result = operator(input_df)
    output_rows = result.collect()
    assert len(output_rows) == expected_count
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    if name in FILTERS:
        assert result.columns == input_df.columns and {
            value for row in output_rows for value in row[2:]
        } == {"extra"}


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_use_single_udf_evaluation_and_no_shuffle(spark, name):
    plan = get_physical_plan(OPERATORS[name][0](table(spark, ROWS)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
