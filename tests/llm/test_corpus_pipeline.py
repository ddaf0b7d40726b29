import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up_texts import load_reference_tokenizer, generate_text

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "n_chars": "int64",
        "original": "string",
        "score": "string",
    }
)


def write_input(data_dir, rows, labels):
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), data_dir / "documents.parquet"
    )
    label_columns = {
        "doc_id": pa.array(labels.keys(), "int64"),
        "quality": pa.array(labels.values(), "int32"),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")


def run(spark, data_dir, rows, labels):
    """Run the pipeline and return its final output and the rows written by each intermediate stage."""
    write_input(data_dir, rows, labels)
    pieces = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out").collect()
    stage_outputs = [
        pq.read_table(data_dir / "out" / name).sort_by("doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.column_names == SCHEMA.names for output in stage_outputs)
    return pieces, [output.to_pylist() for output in stage_outputs]


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, tmp_path
):
    # Synthetic data: a fake password, and texts corrupted with all caps and exclamation marks or with repetition.
    clean = {i: generate_text(i, 900) for i in range(60)} | {
        60: f"{generate_text(60, 900)} password = made-up-value"
    }
    low_quality = {
        i: generate_text(i, 900).upper().replace(" ", "!! ") for i in range(100, 130)
    }
    duplicates = [(0, clean[0]), (200, clean[1]), (201, clean[2] + "more")]
    invalid = [(300, None), (301, ""), (302, "again and " * 200), (None, None)]
    labels = dict.fromkeys(range(40), 1) | dict.fromkeys(range(100, 120), 0)
    pieces, stage_outputs = run(
        spark,
        tmp_path,
        [*clean.items(), *low_quality.items(), *duplicates, *invalid],
        labels,
    )

    ids_after_rules, ids_after_classifier, ids_after_dedup, _ = (
        [row["doc_id"] for row in output] for output in stage_outputs
    )
    assert ids_after_rules == [0, *clean, *low_quality, 200, 201]
    assert ids_after_classifier == [0, *clean, 200, 201]
    assert ids_after_dedup == list(clean)
    expected_texts = [
        text.replace("made-up-value", "[REDACTED]") for text in clean.values()
    ]
    assert [(row["text"], row["n_chars"]) for row in stage_outputs[-1]] == [
        (text, len(text)) for text in expected_texts
    ]

    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    for doc_id, text in enumerate(expected_texts):
        ids = np.frombuffer(
            b"".join(
                piece.token_ids for piece in sorted(pieces) if piece.doc_id == doc_id
            ),
            "<u4",
        )
        assert (tokenizer.decode(ids[:-1].tolist()), ids[-1]) == (text, 1)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert run(spark, tmp_path, [], {}) == ([], [[]] * 4)


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], set()

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            if doc_id in failing_stages:
                raise RuntimeError("stopped for the test")
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def run_pipeline(resume):
        started_stages.clear()
        output_rows = corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out", resume
        ).collect()
        return started_stages, sorted(row.doc_id for row in output_rows)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    write_input(tmp_path, [(i, "text") for i in range(3)], {})
    assert run_pipeline(resume=True) == ([1, 2], [0])
    assert run_pipeline(resume=True) == ([], [0])

    write_input(tmp_path, [(i, "text") for i in range(4)], {})
    failing_stages.add(2)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        run_pipeline(resume=True)
    failing_stages.clear()
    assert run_pipeline(resume=True) == ([2], [0, 3])
    assert json.loads((tmp_path / "out/progress.json").read_text())["n_rows"] == {
        "without_1": 3,
        "without_2": 2,
    }
    assert run_pipeline(resume=False) == ([1, 2], [0, 3])
