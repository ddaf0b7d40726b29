"""Hierarchical multi-length packing of documents into training sequences.

Documents are hash-partitioned into pools of bounded size, which also mixes their sources. This is the only shuffle,
and each text is tokenised once. Within a pool, each document is assigned to the shortest context window that fits it.
Tiers are packed with best-fit decreasing, longest window first, and their gaps are filled from the shorter tiers.
Sequences with the same window and similar attention cost are then grouped into a step to balance load across devices.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    octet_length,
    pmod,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.llm.arrays import iter_slices, to_list
from slotcast.llm.columns import named, get_shuffle_partitions, sanitize_text
from slotcast.llm.tokenizer_files import (
    TOKEN_ID_DTYPE,
    library_encoder,
    broadcast_tokenizer,
)
from slotcast.llm.workers import ship_package

POOL_BYTES = 8 * 2**20

# Fixed overhead added to each document's text size, which bounds the number of short documents in a pool.
_BYTES_PER_DOCUMENT = 128
_ENCODE_BATCH_BYTES = 5 * 2**20


class Piece(NamedTuple):
    """A span of ``length`` tokens of a document, beginning at token offset ``start``. Pieces sort by length."""

    length: int
    document: int
    start: int


@dataclass(frozen=True)
class ContextTiers:
    """Context window sizes, tokens per training step, and the largest gap tolerated to avoid splitting a document."""

    windows: tuple[int, ...] = (256, 512, 1024, 2048)
    step_tokens: int = 32_768
    max_gap: int = 0

    def __post_init__(self) -> None:
        if not self.windows or list(self.windows) != sorted(set(self.windows)):
            raise ValueError("The windows must ascend.")
        if (
            not 0 <= self.max_gap < self.windows[0]
            or self.step_tokens < self.windows[-1]
        ):
            raise ValueError(
                "Every window must be longer than the gap and fit in a step."
            )

    def steps(self, lengths: Sequence[int]) -> Iterator[tuple[int, list[list[Piece]]]]:
        """Pack documents with the given token counts and yield ``(window, sequences)`` for each training step."""
        pending = [
            Piece(length, document, 0) for document, length in enumerate(lengths)
        ]
        for window, shorter_window in reversed(
            list(zip(self.windows, (0, *self.windows)))
        ):
            pending = sorted(
                chunk for piece in pending for chunk in _split_piece(piece, window)
            )
            tier_start = bisect_left(pending, (shorter_window + 1,))
            pending, tier_pieces = pending[:tier_start], pending[tier_start:]
            sequences = self._fill_gaps(
                _best_fit_decreasing(tier_pieces, window), pending, window
            )
            if pending and not shorter_window:
                # There is no shorter tier, so leftovers from the last unpacked sequence form their own sequence.
                sequences.append(pending)
            sequences.sort(key=attention_cost, reverse=True)
            sequences_per_step = self.step_tokens // window
            for offset in range(0, len(sequences), sequences_per_step):
                yield window, sequences[offset : offset + sequences_per_step]

    def _fill_gaps(
        self, sequences: list[list[Piece]], filler: list[Piece], window: int
    ) -> list[list[Piece]]:
        """Fill gaps from the sorted ``filler``, taking the longest piece that fits or else splitting the shortest.

        When the shorter tiers are exhausted, this tier's least-full sequence is unpacked and used as filler.
        """
        unfilled = deque(sorted(sequences, key=_count_tokens, reverse=True))
        filled = []
        while unfilled:
            sequence = unfilled.popleft()
            gap = window - _count_tokens(sequence)
            while gap:
                if not filler and unfilled and gap > self.max_gap:
                    filler.extend(sorted(unfilled.pop()))
                n_fitting = bisect_left(filler, (gap + 1,))
                if not n_fitting and (not filler or gap <= self.max_gap):
                    break
                piece = filler.pop(max(n_fitting - 1, 0))
                if piece.length > gap:
                    insort(
                        filler,
                        Piece(piece.length - gap, piece.document, piece.start + gap),
                    )
                    piece = piece._replace(length=gap)
                sequence.append(piece)
                gap -= piece.length
            filled.append(sequence)
        return filled


def attention_cost(sequence: Sequence[Piece]) -> int:
    """Return the sum of squared piece lengths, the cost of attention when it is masked at piece boundaries."""
    return sum(piece.length**2 for piece in sequence)


def pack_sequences(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: ContextTiers = ContextTiers(),
    *,
    key: str = "doc_id",
    text: str = "text",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per training sequence.

    The output columns are ``sequence_id, step_id, window, attention_cost, token_ids, pieces``. Each document is
    encoded with the ``tokenizers`` library, without adding special tokens, and terminated with ``end_id``. Every
    token belongs to exactly one piece, described by ``doc_id, start, length, doc_tokens, offset``. ``token_ids``
    are unpadded little-endian uint32 values. All but one of a pool's sequences fill their window to within
    ``max_gap`` tokens. The result is independent of row order and partitioning, unless duplicate rows exceed twice
    the average data size per task, in which case they are salted with their input partition ID.

    A null or empty text encodes to just ``end_id``, and long texts are split across windows. Each row is a separate
    document, even if its key is null or duplicated. Other columns are ignored. Empty input gives empty output.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)
    texts = documents.select(named(key).alias("key"), sanitize_text(text).alias("text"))
    pool_id = _assign_pool(texts, pool_bytes)
    schema = StructType.fromDDL(
        "sequence_id bigint, step_id bigint, window int, attention_cost bigint, token_ids binary, pieces array<"
        f"struct<doc_id: {texts.dtypes[0][1]}, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
    )

    def pack_pool(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_broadcast.value)
        eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        sequence_ids = count(group_key[0].as_py() << 32)
        step_ids = count(group_key[0].as_py() << 32)
        for table in _iter_pool_tables(batches, 2 * pool_bytes):
            chunks = iter_slices(table["text"].combine_chunks(), _ENCODE_BATCH_BYTES)
            token_ids = [
                encoded + eos_bytes
                for chunk in chunks
                for encoded in to_list(encoder.encode(chunk))
            ]
            keys = table["key"].to_pylist()
            for window, sequences in tiers.steps(
                [len(encoded) // TOKEN_ID_DTYPE.itemsize for encoded in token_ids]
            ):
                step = {"step_id": next(step_ids), "window": window}
                rows = [
                    {
                        "sequence_id": next(sequence_ids),
                        **step,
                        **_assemble_sequence(seq, keys, token_ids),
                    }
                    for seq in sequences
                ]
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    partitioned_df = texts.withColumn("pool", pool_id.cast("int")).repartitionById(
        get_shuffle_partitions(texts), "pool"
    )
    return (
        partitioned_df.sortWithinPartitions("pool", "key", "text")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_sequences`` to one row per piece, with ``token_ids`` sliced to that piece."""
    pieces = sequences.select(
        inline("pieces"), "sequence_id", "step_id", "window", "token_ids"
    )
    byte_offset, n_bytes = (
        (col(name) * TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    return pieces.withColumn(
        "token_ids", substring("token_ids", byte_offset + 1, n_bytes)
    )


def _assign_pool(texts: DataFrame, pool_bytes: int) -> Column:
    """Assign rows to pools by hash. The scan that sizes the pools also finds duplicate-skewed buckets to salt."""
    n_partitions = get_shuffle_partitions(texts)
    row_hash = xxhash64("key", "text")
    bucket = pmod(row_hash, n_partitions)
    row_bytes = octet_length("text").cast("bigint") + _BYTES_PER_DOCUMENT
    bucket_sizes = dict(texts.groupBy(bucket).agg(F.sum(row_bytes)).collect())
    total_bytes = sum(bucket_sizes.values()) or 1
    if skewed_buckets := [
        i
        for i, size in bucket_sizes.items()
        if size > 2 * max(total_bytes / n_partitions, pool_bytes)
    ]:
        row_hash = when(
            bucket.isin(skewed_buckets), xxhash64(row_hash, spark_partition_id())
        ).otherwise(row_hash)
    return pmod(row_hash, math.ceil(total_bytes / pool_bytes))


def _count_tokens(sequence: Sequence[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _split_piece(piece: Piece, window: int) -> Iterator[Piece]:
    for offset in range(0, piece.length, window):
        yield Piece(
            min(window, piece.length - offset), piece.document, piece.start + offset
        )


def _best_fit_decreasing(
    sorted_pieces: Sequence[Piece], window: int
) -> list[list[Piece]]:
    """Place each piece, longest first, in the sequence with the smallest gap that fits it. Expects ascending input."""
    sequences: list[list[Piece]] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(sorted_pieces):
        best_fit_index = bisect_left(gaps, (piece.length,))
        if best_fit_index == len(gaps):
            gaps.append((window, len(sequences)))
            sequences.append([])
        gap, sequence_index = gaps.pop(best_fit_index)
        sequences[sequence_index].append(piece)
        if gap > piece.length:
            insort(gaps, (gap - piece.length, sequence_index))
    return sequences


def _iter_pool_tables(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a pool as one table, or as several if duplicate rows, which share a hash, push it past ``max_bytes``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(
                buffered.nbytes + _BYTES_PER_DOCUMENT * buffered.num_rows
                for buffered in buffer
            )
            >= max_bytes
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assemble_sequence(
    sequence: Sequence[Piece], keys: Sequence[object], token_ids: Sequence[bytes]
) -> dict:
    itemsize = TOKEN_ID_DTYPE.itemsize
    offsets = accumulate((piece.length for piece in sequence), initial=0)
    return {
        "attention_cost": attention_cost(sequence),
        "token_ids": b"".join(
            token_ids[doc][start * itemsize : (start + length) * itemsize]
            for length, doc, start in sequence
        ),
        "pieces": [
            (keys[doc], start, length, len(token_ids[doc]) // itemsize, offset)
            for (length, doc, start), offset in zip(sequence, offsets)
        ],
    }
