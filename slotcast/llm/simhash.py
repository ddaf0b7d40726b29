"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints at a small Hamming distance.

Grouping reads the text once and never shuffles it. Fingerprints are deduplicated before the similarity search,
so any number of exact duplicates costs a single row. The ``anchors`` module finds edges between distinct
fingerprints, and ``components`` groups them into connected components.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from slotcast.llm.anchors import MAX_ANCHOR_ROWS, find_near_duplicate_edges
from slotcast.llm.arrays import TextSegments, expand_runs, lengths_to_offsets, to_list
from slotcast.llm.columns import named, sanitize_text
from slotcast.llm.components import label_connected_components
from slotcast.llm.workers import map_slices
from slotcast.operators.lookup import Lookup, lookup_join
from slotcast.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 250_000
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(
    spark: SparkSession, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash of the full text as a bigint column.

    ASCII letters are lowercased and words are split on ASCII whitespace. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all the words if there are fewer. Repeated shingles count each time. A bit is 1 if it
    is set in the XXH64 hash of more than half the shingles, so ties give 0. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return map_slices(
        spark,
        sanitize_text(text),
        partial(_compute_fingerprints, shingle_words),
        "bigint",
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
    anchor_rows: int = MAX_ANCHOR_ROWS,
) -> DataFrame:
    """Return ``doc_id`` (the integer key), ``fingerprint``, ``component_id`` and ``text_hash`` for each input row.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest key in the row's connected component. Blank texts have fingerprint 0 and are matched like any other.
    Rows that share a key are grouped independently by their text. Rows with a null key belong to no group and
    have a null ``component_id``. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints_df = materialize(
        documents.select(
            named(key).cast("bigint").alias("doc_id"),
            fingerprint(documents.sparkSession, text, shingle_words).alias(
                "fingerprint"
            ),
            xxhash64(named(text)).alias("text_hash"),
        )
    )
    by_fingerprint = fingerprints_df.filter("doc_id IS NOT NULL").groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("label"), F.max("doc_id").alias("greatest")
        )
    )
    components_df = label_connected_components(
        find_near_duplicate_edges(
            distinct_df.drop("greatest"), max_distance, anchor_rows
        )
    )

    # Most documents have no exact or near duplicate, so they need no entry in the lookup table.
    duplicates_df = (
        distinct_df.filter("label < greatest").drop("greatest").union(components_df)
    )
    label_lookup = Lookup.of(
        duplicates_df.groupBy("fingerprint").agg(F.min("label").alias("label")),
        ["fingerprint"],
    )
    component_id = when(isnotnull("doc_id"), coalesce("label", "doc_id")).alias(
        "component_id"
    )
    return lookup_join(fingerprints_df, [label_lookup]).select(
        "doc_id", "fingerprint", component_id, "text_hash"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each group from ``near_duplicate_groups``, with its original columns.

    If several rows share that key, only one is kept. Rows with a null key are always kept. The keys to drop are
    broadcast if their measured size is small enough; the text is shuffled only if they are too large.
    """
    groups_df = near_duplicate_groups(
        documents, shingle_words, max_distance, key=key, text=text
    )
    canonical_text_hash = F.min(
        when(col("doc_id") == col("component_id"), col("text_hash"))
    ).alias("leading_text")
    key_stats_df = (
        groups_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(count("*").alias("n_rows"), canonical_text_hash)
    )
    duplicate_lookup = Lookup.of(
        key_stats_df.filter("n_rows > 1 OR leading_text IS NULL"), ["doc_id"]
    )

    keyed_df = documents.select(
        named(key).cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    joined_df = lookup_join(keyed_df, [duplicate_lookup])
    deduplicated_df = joined_df.filter("n_rows IS NULL")
    if not duplicate_lookup.table.filter("leading_text IS NOT NULL").isEmpty():
        canonical_df = joined_df.filter(
            xxhash64(col("row")[text]) == col("leading_text")
        )
        deduplicated_df = deduplicated_df.union(canonical_df.dropDuplicates(["doc_id"]))
    return deduplicated_df.select("row.*")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TextSegments.words(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts, words.counts - lengths + 1, 0)
    starts = expand_runs(lengths_to_offsets(words.counts)[:-1], n_shingles)
    text_indices = words.text_of[starts]

    # Building a histogram per hash byte is eight times less work than counting each bit separately.
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        hashes = _hash_shingles(
            words.values, starts[batch], lengths[text_indices[batch]]
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                text_indices[batch] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
    majority_bits = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hash_shingles(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32),
        words.take(expand_runs(starts, lengths)),
    )
    shingles = to_list(
        pc.binary_join(word_lists, pa.scalar(" ", words.type)).cast(pa.binary())
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
