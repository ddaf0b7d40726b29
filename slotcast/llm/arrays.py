"""NumPy views of Arrow columns for vectorized processing of text and vector batches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2**20

# Fixed overhead added to each value's size, which caps the number of short values in a slice.
_BYTES_PER_VALUE = 512


def split_by_cost(costs: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` ranges that each cost at most ``limit`` or contain a single item."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + limit, "right"
                )
            )
            - 1,
        )
        yield start, stop
        start = stop


def iter_slices(
    values: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, each at most ``max_bytes`` or a single value."""
    costs = pc.binary_length(values).to_numpy().astype(np.int64) + _BYTES_PER_VALUE
    return (values[start:stop] for start, stop in split_by_cost(costs, max_bytes))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_first)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated value bytes, and the offsets of the values within it."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and byte offsets; the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list array; the inverse of ``to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_struct(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """Build a struct array from equal-length arrays keyed by field name."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TextSegments:
    """The words or lines of a batch of texts in one flat array; ``text_of`` maps each segment to its text's index."""

    values: pa.Array
    text_of: np.ndarray
    n_texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> TextSegments:
        """Split texts into words on ASCII whitespace."""
        segments = pc.ascii_split_whitespace(texts)
        return cls._of(segments, pc.binary_length(segments.flatten()))

    @classmethod
    def lines(cls, texts: pa.Array) -> TextSegments:
        """Split texts on line feeds, dropping blank lines."""
        segments = pc.split_pattern(texts, "\n")
        return cls._of(
            segments, pc.binary_length(pc.ascii_trim_whitespace(segments.flatten()))
        )

    @classmethod
    def _of(cls, segments: pa.ListArray, content_bytes: pa.Array) -> TextSegments:
        mask = content_bytes.to_numpy() > 0
        return cls(
            segments.flatten().filter(mask),
            pc.list_parent_indices(segments).to_numpy()[mask],
            len(segments),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of segments in each text."""
        return np.bincount(self.text_of, minlength=self.n_texts)

    @cached_property
    def chars(self) -> np.ndarray:
        """The length of each segment in code points."""
        return pc.utf8_length(self.values).to_numpy().astype(np.int64)

    @cached_property
    def codes(self) -> np.ndarray:
        """An integer key per segment, equal iff both text and value match. The high 32 bits hold the text index."""
        return self.text_of << 32 | self.values.dictionary_encode().indices.to_numpy()

    def total(self, segment_values: np.ndarray) -> np.ndarray:
        """Sum per-segment integers or booleans for each text."""
        return np.diff(
            lengths_to_offsets(segment_values)[lengths_to_offsets(self.counts)]
        )


def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts, treating a zero denominator as 1 so that 0 / 0 is 0."""
    return numerator / np.maximum(denominator, 1)
