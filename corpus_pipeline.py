"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage is written to Parquet and read back by the next, so losing an executor only reruns that executor's tasks.
All stages except the last preserve the ``documents`` schema. With ``--resume``, an interrupted run continues after
its last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from slotcast.llm import jobs, repetition, secret_scan, simhash
from slotcast.llm.columns import unique_column_name
from slotcast.llm.progress import ProgressTracker
from slotcast.session import build_session
from slotcast.sources.storage import resolve_output_dir, save_table, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive. Null text counts as too short."""
    return repetition.drop_repetitive(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop any document scoring below 0.5.

    Nothing is dropped if no document is labelled.
    """
    return jobs.fit_quality_model(docs, sf_dir).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance of at most 3), keeping the lowest document id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No documents are dropped."""
    original_text_col = unique_column_name(docs, "original")
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_text_col, col("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
            col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, sequence position and training step."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the last stage's output.

    ``output_dir`` gets one table per stage and a ``progress.json`` with each stage's row count. With ``resume``,
    the stages recorded there are skipped, unless the documents or labels have changed since.
    """
    run_dir = resolve_output_dir(spark, output_dir, "corpus")
    progress = ProgressTracker(
        spark,
        run_dir,
        [f"{sf_dir}/documents.parquet", f"{sf_dir}/labels.parquet"],
        resume,
    )
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in progress.n_rows:
            with scratch_scope(spark):
                progress.finish(
                    name,
                    save_table(stage(spark, docs, sf_dir), f"{run_dir}/{name}").count(),
                )
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder that gets one table per stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a run on the same input finished",
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir, options.resume)
