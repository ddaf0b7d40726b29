"""Jobs that run each corpus operator on a full table in a data directory and report one row per result.

Large outputs are summarized as checksums and digests so that runs can be compared.
The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from slotcast.llm import (
    bpe,
    chat,
    html_text,
    packing,
    repetition,
    secret_scan,
    sharding,
    simhash,
)
from slotcast.llm.neighbours import NeighbourIndex
from slotcast.llm.quality import QualityModel
from slotcast.sources.tables import spread

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Return each document's shard, slot and text checksum, using shards of nearly equal byte size.

    Shards are balanced by bytes (``law``), so assignments may change when a shard is added (``grown_shard`` is null).
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", checksum
    )
    sharded = sharding.assign_shards(documents, n_shards, keep=["doc_id", "text_crc32"])
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "byte_offset",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), k
    )


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third excluded from training to evaluate the model."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(False)
    )


def fit_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return QualityModel.fit(documents, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality, and whether its label was held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = fit_quality_model(documents, data_dir).score(documents)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def pack_with_checksums(
    documents: DataFrame, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack documents into sequences and return each chunk's position, token ids and token id checksum."""
    chunks = packing.explode_pieces(
        packing.pack_sequences(documents, tokenizer, END_OF_DOCUMENT_ID)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset", "window", "step_id"
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "token_ids"
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return the position of each document chunk within packed sequences of up to 2,048 tokens."""
    return pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).drop("token_ids")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-matched ones."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_secrets(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with all earlier turns as its context."""
    return chat.expand_prefixes(
        read_corpus_table(spark, data_dir, "conversations"), train_turn_end=True
    )


def audit_chat_formatting(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format each conversation, parse the output back, and return digests of its turns and trainable text."""
    examples = chat.expand_prefixes(turns, template, keep_unanswered=True)
    # Aggregate the two groups separately so that only the replies of long conversations are shuffled again.
    short_df = examples.filter("NOT is_spread")
    long_df = examples.filter("is_spread")
    return _compute_conversation_digests(short_df, template).union(
        _compute_conversation_digests(long_df, template)
    )


def _compute_conversation_digests(
    examples: DataFrame, template: chat.ChatTemplate
) -> DataFrame:
    formatted = col("formatted")
    target = template.read_target(formatted, col("loss_start"), col("loss_end"))
    parsed = examples.select(
        "conv_id",
        length(formatted).alias("n_chars"),
        when(col("is_last"), template.read_turns(formatted)).alias("turns"),
        struct("n_turns", target.alias("text")).alias("target"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    per_conversation = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(sha2(array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        concat_ws("", sort_array(collect_list("target"))["text"]).alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    loss_cols = length("loss").cast("bigint").alias("loss_chars"), sha2(
        "loss", 256
    ).alias("loss_sha256")
    return per_conversation.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_cols,
        "formatted_chars",
        "n_examples",
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return repetition.check_repetition(documents).drop("text")


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json"
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        spread(read_corpus_table(spark, data_dir, "documents")), tokenizer
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized.select("doc_id", "n_tokens", *digests)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return html_text.extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
