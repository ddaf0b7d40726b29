"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2012).

The anchors are the codewords of a Hamming code, whose covering radius is 1: every bit string has exactly one *home*
anchor within one bit. Each string is replicated to every anchor within the radius plus the threshold, which includes
the home anchor of every string within the threshold. At each anchor, a string is compared only with the strings that
have it as their home anchor.

Covering all 64 bits with threshold 3 would take about ten thousand replicas per fingerprint. By the pigeonhole
principle, one of the two halves differs in at most one bit, so each half is covered with threshold 1 instead. This
takes 32 replicas over 2^27 anchors, with no false negatives. Other distances use fewer or more segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from slotcast.llm.arrays import expand_runs, run_starts, split_by_cost
from slotcast.llm.components import EDGE_SCHEMA, find_roots
from slotcast.llm.workers import ship_package
from slotcast.operators.lookup import Lookup, lookup_join

MAX_ANCHOR_ROWS = 2048

_SAMPLES_PER_FULL_ANCHOR = 32
_COMPARISON_BATCH_SIZE = 500_000

# Each connected component is emitted as a tree with this fan-out, so no fingerprint becomes a high-degree node.
_CHILDREN_PER_NODE = 16


@dataclass(frozen=True)
class HammingCovering:
    """A split into ``n_segments`` bit segments, each covered by a Hamming code with ``n_check_bits`` check bits."""

    n_segments: int
    n_check_bits: int

    @classmethod
    def for_distance(cls, max_distance: int) -> HammingCovering:
        """Choose the longest segments such that any matching pair differs by at most one bit in some segment."""
        if not 0 <= max_distance <= 17:
            raise ValueError("The bit distance must be 0 to 17.")
        n_segments = max_distance // 2 + 1
        return cls(n_segments, (64 // n_segments + 1).bit_length() - 1)

    def replicate(self, fingerprints: DataFrame) -> DataFrame:
        """Replicate each row to every ``anchor`` of its ``fingerprint``; ``at_home`` flags the home anchors."""
        mask_arrays = (
            f"array({', '.join(f'{mask}L' for mask in self._flips(i))})"
            for i in range(2**self.n_check_bits)
        )
        flip_masks = expr(f"array({', '.join(mask_arrays)})[syndrome]")
        segments = fingerprints.select("*", self._segments(col("fingerprint")))
        replicas = segments.select(
            "*", posexplode(flip_masks).alias("position", "flip")
        )
        anchor = col("bits").bitwiseXOR(col("flip")).alias("anchor")
        return replicas.select(
            *fingerprints.columns, anchor, (col("position") == 0).alias("at_home")
        )

    def _segments(self, fingerprint: Column) -> Column:
        """Explode a fingerprint into one ``(bits, syndrome)`` row per segment; ``bits`` includes the segment index."""
        length = 2**self.n_check_bits - 1
        segments = []
        for idx in range(self.n_segments):
            bits = shiftrightunsigned(fingerprint, idx * length).bitwiseAND(
                2**length - 1
            )
            masks = [
                sum(1 << pos for pos in range(length) if (pos + 1) >> bit & 1)
                for bit in range(self.n_check_bits)
            ]
            syndrome = sum(
                bit_count(bits.bitwiseAND(mask)) % 2 * 2**bit
                for bit, mask in enumerate(masks)
            )
            segments.append(
                struct(
                    bits.bitwiseOR(idx << length).alias("bits"),
                    syndrome.alias("syndrome"),
                )
            )
        return inline(array(*segments))

    def _flips(self, syndrome: int) -> list[int]:
        """Return the XOR masks of up to two bits that map a string with this syndrome to a codeword, home anchor first."""
        if not syndrome:
            return [0]
        pairs = ((i, i ^ syndrome) for i in range(1, 2**self.n_check_bits))
        return [
            2 ** (syndrome - 1),
            *(2 ** (i - 1) + 2 ** (j - 1) for i, j in pairs if i < j),
        ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, anchor_rows: int = MAX_ANCHOR_ROWS
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance`` bits.

    The input ``(fingerprint, label)`` rows must be distinct and cheap to re-read. A skewed anchor with more than about
    ``anchor_rows`` replicas is salted into groups of that size, and each pair of groups is compared in its own tile.
    Tasks emit only a spanning forest of the matching pairs, never the full set of pairs.
    """
    ship_package(fingerprints.sparkSession)
    covering = HammingCovering.for_distance(max_distance)
    replicas = lookup_join(
        covering.replicate(fingerprints),
        [_find_skewed_anchors(fingerprints, covering, anchor_rows)],
    )
    n_groups = coalesce("n_groups", lit(1))
    group = pmod(xxhash64("fingerprint"), n_groups)
    other_group = col("other_group")
    # Hash collisions are harmless: the colliding tiles are just compared as one.
    tile = xxhash64(
        "anchor", least(group, other_group), greatest(group, other_group)
    ).alias("tile")
    return (
        replicas.withColumn("other_group", explode(sequence(lit(0), n_groups - 1)))
        .select(tile, "fingerprint", "label", "at_home")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_compare_tiles, max_distance), EDGE_SCHEMA)
    )


def _find_skewed_anchors(
    fingerprints: DataFrame, covering: HammingCovering, anchor_rows: int
) -> Lookup:
    """Estimate the number of salt groups per skewed anchor. Sampling affects only load balancing, never the matches."""
    fraction = min(1.0, _SAMPLES_PER_FULL_ANCHOR / anchor_rows)
    sampled = covering.replicate(fingerprints.sample(fraction, seed=0))
    group_counts = sampled.groupBy("anchor").agg(
        ceil(count("*") / (fraction * anchor_rows)).alias("n_groups")
    )
    return Lookup.of(group_counts.filter("n_groups > 1"), ["anchor"])


def _compare_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for complete tiles, buffering each batch's last tile because it may continue in the next batch."""
    buffered = None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_tile_start = run_starts(rows["tile"].to_numpy())[-1]
        yield _build_spanning_edges(rows[:last_tile_start], max_distance)
        buffered = rows[last_tile_start:]
    if buffered is not None:
        yield _build_spanning_edges(buffered, max_distance)


def _build_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    tiles, fingerprints, labels = (
        batch[name].to_numpy() for name in ("tile", "fingerprint", "label")
    )
    bits = fingerprints.view(np.uint64)
    home_indices = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
    tile_starts = np.searchsorted(tiles, tiles[home_indices], "left")
    tile_sizes = np.searchsorted(tiles, tiles[home_indices], "right") - tile_starts

    roots = np.arange(len(batch))
    for start, stop in split_by_cost(tile_sizes, _COMPARISON_BATCH_SIZE):
        left = np.repeat(home_indices[start:stop], tile_sizes[start:stop])
        right = expand_runs(tile_starts[start:stop], tile_sizes[start:stop])
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = find_roots(roots, left[is_match], right[is_match])

    order = np.argsort(roots, kind="stable")
    component_starts = np.searchsorted(roots[order], roots[order])
    ranks = np.arange(len(batch)) - component_starts
    children = order[ranks > 0]
    parents = order[(component_starts + (ranks - 1) // _CHILDREN_PER_NODE)[ranks > 0]]
    min_labels = np.minimum(labels[children], labels[parents])
    return pa.record_batch(
        {
            "node": fingerprints[children],
            "other": fingerprints[parents],
            "label": min_labels,
        }
    )
