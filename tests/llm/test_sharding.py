import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from slotcast.llm import jobs
from slotcast.llm.sharding import assign_shards, write_shards
from tests.helpers import get_physical_plan, get_sample_dir
from tests.llm.made_up_texts import (
    create_documents_df,
    collect_sorted,
    edge_case_and_sample_texts,
    generate_text,
    write_documents,
)


def brute_force(texts, n_shards):
    contents = [(text or "").encode() for text in texts]
    total_bytes = sum(map(len, contents)) + len(texts)
    offset = 0
    rows_per_shard = Counter()
    for content in contents:
        size = len(content) + 1
        shard = (2 * offset + size) * n_shards // (2 * total_bytes)
        yield size, zlib.crc32(content), shard, rows_per_shard[shard], offset
        rows_per_shard[shard] += 1
        offset += size


@pytest.mark.parametrize("n_shards", [1, 16, 1000])
def test_manifest_matches_global_running_sum(spark, tmp_path, n_shards):
    texts = edge_case_and_sample_texts()
    manifest_df = jobs.shard_manifest(spark, write_documents(tmp_path, texts), n_shards)
    columns = "size", "text_crc32", "shard", "slot", "byte_offset"
    assert [
        tuple(map(row.get, columns)) for row in collect_sorted(manifest_df)
    ] == list(brute_force(texts, n_shards))


def test_shards_are_balanced_without_python_udfs_or_single_partition(spark):
    manifest_df = jobs.shard_manifest(spark, get_sample_dir("sf0.01"))
    assert not [
        plan_node
        for plan_node in ("Python", "Arrow", "SinglePartition")
        if plan_node in get_physical_plan(manifest_df)
    ]
    actual = manifest_df.toPandas()
    sizes = actual.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 16 and (sizes - sizes.mean()).abs().max() <= actual["size"].max()
    )


def test_duplicate_rows_with_null_key_are_distributed_and_get_unique_slots(spark):
    skewed_df = spark.range(9000).selectExpr(
        "if(id < 6000, NULL, string(id)) AS source", "'same' AS text"
    )
    actual = (
        assign_shards(skewed_df, 3, ["source"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(zip(actual.shard, actual.slot)) == [
        divmod(i, 3000) for i in range(9000)
    ]
    assert set(actual[actual.source.isna()].shard) == {0, 1}
    assert actual.task.value_counts().max() < 2250


def test_shard_files_preserve_document_order(spark, tmp_path):
    texts = [None, *(generate_text(i, i % 40) for i in range(200))]
    written_df = write_shards(
        create_documents_df(spark, texts), str(tmp_path / "shards"), 4
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ] == texts
    assert [row["shard"] for row in collect_sorted(written_df)] == [
        row[2] for row in brute_force(texts, 4)
    ]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(create_documents_df(spark, ["text"]), 0)
