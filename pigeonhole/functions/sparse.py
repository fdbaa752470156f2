"""Sparse vectors: their layout in tables, and NumPy views of them for use inside tasks.

A vector is two columns, ``indices array<int>`` (ascending) and ``weights array<double>``.
Features that aren't listed are 0, and listed ones may be.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

# The number of hash buckets, and so the length of every vector.
NUM_FEATURES = 1 << 18
MAX_DENSE_CELLS = 1 << 22
ENTRIES_PER_BATCH = 1 << 19
_WORK_PER_CHUNK = 1 << 17


def explode_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """One row ``(*keep, feature, weight)`` for each non-zero entry of each vector."""
    pairs = inline(arrays_zip("indices", "weights")).alias("feature", "weight")
    return vectors.select(*keep, pairs).where("weight != 0")


def split_vector_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of vectors between rows, so that the memory for working on one doesn't grow with their length."""
    for batch in batches:
        part = batch["indices"].value_lengths().to_numpy().cumsum() // ENTRIES_PER_BATCH
        bounds = [*np.flatnonzero(np.diff(part, prepend=-1)), len(batch)]
        yield from (
            batch.slice(first, end - first) for first, end in itertools.pairwise(bounds)
        )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ..., start + length - 1``, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


@dataclass(frozen=True)
class SparseRows:
    """The non-zero entries of a batch of rows, as three parallel arrays ordered by row."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> SparseRows:
        """Read the vectors of a batch, leaving out stored zeros."""
        return cls.of_lists(batch["indices"], batch["weights"])

    @classmethod
    def of_lists(cls, columns: pa.ListArray, values: pa.ListArray) -> SparseRows:
        """Read one list of columns and one of values per row, leaving out stored zeros."""
        row = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
        stored = cls(
            len(columns), row, columns.flatten().to_numpy(), values.flatten().to_numpy()
        )
        return stored.where(stored.value != 0)

    def lists(self, *per_entry: np.ndarray) -> list[pa.ListArray]:
        """Arrays with one element per entry, as one list per row."""
        offsets = self.offsets()
        return [pa.ListArray.from_arrays(offsets, values) for values in per_entry]

    def at(self, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """The weight of each given feature in the vector of the row given with it."""
        (width, marks), weights = self._marks, np.zeros(len(row))
        asked = np.flatnonzero(marks[row * width + (feature & width - 1)])
        (keys, values), wanted = (
            self._by_key,
            row[asked] * NUM_FEATURES + feature[asked],
        )
        entry = keys.searchsorted(wanted)
        weights[asked] = np.where(keys[entry] == wanted, values[entry], 0)
        return weights

    @cached_property
    def _marks(self) -> tuple[int, np.ndarray]:
        """For each row, a mark at the last bits of each of its features. Most absent features need no search."""
        width = 8 << (len(self.row) // max(self.n_rows, 1)).bit_length()
        marks = np.zeros(self.n_rows * width, bool)
        marks[self.row * width + (self.column & width - 1)] = True
        return width, marks

    @cached_property
    def _by_key(self) -> tuple[np.ndarray, np.ndarray]:
        return np.append(
            self.row * NUM_FEATURES + self.column, self.n_rows * NUM_FEATURES
        ), np.append(self.value, 0)

    def where(self, mask: np.ndarray) -> SparseRows:
        """The same rows with only the entries that the mask picks."""
        picks = np.flatnonzero(mask)
        return SparseRows(
            self.n_rows, self.row[picks], self.column[picks], self.value[picks]
        )

    def offsets(self) -> np.ndarray:
        """Where each row's entries start, followed by the number of entries."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))

    def chunks(self, work_per_row: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Runs of whole rows that are little enough work to stay in the CPU cache, and their entries."""
        bounds = [
            *np.flatnonzero(
                np.diff(np.cumsum(work_per_row) // _WORK_PER_CHUNK, prepend=-1)
            ),
            self.n_rows,
        ]
        offsets = self.offsets()
        return (
            (slice(first, end), slice(offsets[first], offsets[end]))
            for first, end in itertools.pairwise(bounds)
        )


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix in compressed rows: the entries of row ``keys[i]`` lie from ``starts[i]`` up to ``starts[i + 1]``."""

    keys: np.ndarray
    starts: np.ndarray
    width: int
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def alike(
        cls,
        key: np.ndarray,
        column: np.ndarray,
        width: int,
        values: Sequence[np.ndarray],
    ) -> list[SparseMatrix]:
        """One matrix for each array of values, all sharing the places of their entries."""
        order = np.argsort(key)
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        places = (
            key[order[starts]],
            np.append(starts, len(key)),
            width,
            column[order].astype(np.int32),
        )
        return [cls(*places, value[order]) for value in values]

    def products(self, rows: SparseRows) -> Iterator[tuple[slice, np.ndarray]]:
        """Rows times this matrix, a few rows at a time, with -inf wherever no two entries meet.

        The rows' columns are this matrix's keys, and every row must have an entry. Nothing is
        yielded if no entries meet at all.
        """
        keys, key_of_entry = np.unique(rows.column, return_inverse=True)
        starts = self.starts[self.keys.searchsorted(keys, "left")]
        lengths = self.starts[self.keys.searchsorted(keys, "right")] - starts
        if not lengths.any():
            return iter(())
        if len(keys) * self.width <= MAX_DENSE_CELLS:
            return self._dense_products(rows, key_of_entry, starts, lengths)
        return self._sparse_products(rows, starts[key_of_entry], lengths[key_of_entry])

    def _dense_products(
        self,
        rows: SparseRows,
        key_of_entry: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Spell out the matrix rows that are needed. With few columns, that is several times faster."""
        places = spans(starts, lengths)
        cells = np.repeat(np.arange(len(starts)), lengths), self.column[places]
        dense = np.zeros((len(starts), self.width))
        is_entry = np.zeros((len(starts), self.width), bool)
        dense[cells], is_entry[cells] = self.value[places], True
        entry_bits = np.packbits(is_entry, axis=1)
        offsets = rows.offsets()
        per_row = np.diff(offsets)
        is_even = per_row.min() == per_row.max()
        for some, part in rows.chunks(per_row * self.width):
            if is_even:
                # Rows of one length, such as the leaves reached in a forest, add up without a loop over the rows.
                keys, values = (
                    own[part].reshape(-1, per_row[0]).T
                    for own in (key_of_entry, rows.value)
                )
                sums = np.einsum("erc,er->rc", dense.take(keys, axis=0), values)
                bits = np.bitwise_or.reduce(entry_bits.take(keys, axis=0))
            else:
                firsts = offsets[some] - part.start
                sums = np.add.reduceat(
                    dense[key_of_entry[part]] * rows.value[part, None], firsts
                )
                bits = np.bitwise_or.reduceat(entry_bits[key_of_entry[part]], firsts)
            met = np.unpackbits(bits, 1, self.width)
            yield some, np.where(met, sums, -np.inf)

    def _sparse_products(
        self, rows: SparseRows, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        for some, part in rows.chunks(
            np.bincount(rows.row, lengths, rows.n_rows) + self.width
        ):
            places = spans(starts[part], lengths[part])
            cells = (
                np.repeat((rows.row[part] - some.start) * self.width, lengths[part])
                + self.column[places]
            )
            sums = np.full((some.stop - some.start) * self.width, -np.inf)
            sums[cells] = 0
            sums += np.bincount(
                cells,
                np.repeat(rows.value[part], lengths[part]) * self.value[places],
                len(sums),
            )
            yield some, sums.reshape(-1, self.width)
