"""Synthetic test data and shared helpers for the corpus tests."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from slotcast.sources.tables import create_small_df
from tests.helpers import get_sample_dir

SYLLABLES = "ka lo mi ne ru sa ti vo wé zu ß ch".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of random pseudo-words in which repeated phrases are unlikely."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003space\x1cseparator\u0085next \u00a0 \u3000 \u2028 end ",
    "İstanbul ΟΔΟΣ STRAẞE e\u0301 \u0301 ﬁ 🚧🚧 中文 text\0with\0nulls",
    "it's we'll  I'M 12345 3.14 ٣ <|endoftext|> <|startoftext|>x <|ENDOFTEXT|>\n\n\n  tail  ",
    "a\nb\na\n\n \n \na\r\nb",
    "aaaaaaa " * 9 + "a" * 3001,
    "#*$%&|<> " * 30,
    generate_text(0, 60),
    generate_text(0, 60),
    generate_text(1, 250_000),
]


def create_documents_df(spark, texts, n_partitions=3):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_small_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(n_partitions)


def write_documents(data_dir: Path, texts) -> str:
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    return str(data_dir)


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()


def edge_case_and_sample_texts() -> list[str | None]:
    return EDGE_CASE_TEXTS + [row["text"] for row in read_sample_rows("documents")]


def collect_sorted(df, key="doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
