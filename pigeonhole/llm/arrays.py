"""Views of Arrow batches as NumPy arrays, for the steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fold one more 64-bit value into each running hash."""
    state = (state ^ values) * HASH_MULTIPLIER
    return state ^ (state >> np.uint64(32))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a binary column holds at most ``max_bytes`` plus one value in each."""
    for batch in batches:
        for begin, end in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(begin, end - begin)


def chunk_ranges(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes, without the last one's, stay within the budget."""
    begins = group_starts((np.cumsum(sizes) - sizes) // budget).tolist()
    return zip(begins, [*begins[1:], len(sizes)])


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, one after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """View bytes as one integer per position, made of the bytes that start there."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def to_dense_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros or cut to one width."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    longest = max(lengths.max(initial=0), width or 0)
    rows = np.zeros((len(lengths), longest), values.dtype)
    rows[np.arange(longest) < lengths[:, None]] = values
    return rows[:, :width]
