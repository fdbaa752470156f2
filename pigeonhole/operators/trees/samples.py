"""Training rows packed into blocks shared by all fits and trees, and sampled into slots."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from pigeonhole.functions.packed import (
    PackedArrays,
    batch_by_size,
    lengths_to_offsets,
    run_starts,
)
from pigeonhole.functions.sparse import (
    NUM_FEATURES,
    SparseRows,
    split_vector_batches,
    spans,
)
from pigeonhole.operators.selection import SelectedFeatures
from pigeonhole.operators.training_set import ALL_ROWS
from pigeonhole.operators.trees.specs import TreeSpec

# Items are sparse entries (counted by row and again by feature) plus (row, root) pairs. Each takes up to five bytes.
ITEMS_PER_BLOCK = 7_000_000
_ROWS_PER_STEP = 1 << 17
# Once a slot reaches both this row count and this fraction of its block, a bitmap is smaller and faster than a list.
_CROWD_ROWS, _CROWD_SHARE = 128, 1 / 16


@dataclass(frozen=True)
class SparseBlock(PackedArrays):
    """The sparse entries of a block of rows, indexed both by row and by feature.

    A *value* is a distinct (``feature``, ``value_label``, ``weight``) tuple; value ids follow that sort order.
    ``values`` lists the value ids of each row, and ``holders`` is the inverted index from values to rows.
    """

    feature: np.ndarray
    value_label: np.ndarray
    weight: np.ndarray
    row_offsets: np.ndarray
    values: np.ndarray
    value_offsets: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, entries: SparseRows, labels: BlockLabels) -> SparseBlock:
        weight_no, weights = pd.factorize(entries.value, sort=True)
        label_no = labels.label_no[entries.row]
        keys = (
            entries.column.astype(np.int64) * len(labels.distinct) + label_no
        ) * len(weights) + weight_no
        order = np.argsort(keys)
        offsets = np.append(run_starts(keys[order]), len(keys)).astype(np.int32)
        first_idx = order[offsets[:-1]]
        values = np.empty(len(keys), np.min_scalar_type(len(offsets)))
        values[order] = np.arange(len(first_idx)).repeat(np.diff(offsets))
        value_fields = (
            entries.column[first_idx],
            label_no[first_idx],
            entries.value[first_idx],
        )
        return cls(
            *value_fields,
            entries.offsets(),
            values,
            offsets,
            _downcast(entries.row, entries.n_rows)[order],
        )

    @property
    def n_rows(self) -> int:
        return len(self.row_offsets) - 1

    @cached_property
    def first_value(self) -> np.ndarray:
        """The start offset of each feature's values, followed by the total number of values."""
        return lengths_to_offsets(np.bincount(self.feature, minlength=NUM_FEATURES))

    @cached_property
    def vectors(self) -> SparseRows:
        row = np.arange(self.n_rows).repeat(np.diff(self.row_offsets))
        return SparseRows(
            self.n_rows,
            row,
            self.feature.take(self.values),
            self.weight.take(self.values),
        )

    def values_of(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated value ids of the given rows and the number of values per row."""
        starts = self.row_offsets.take(row_indices)
        lengths = self.row_offsets[1:].take(row_indices) - starts
        return self.values.take(spans(starts, lengths)), lengths

    def weights_at(self, row_indices: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Look up the weight of each (row, feature) pair. Indexing the whole block only pays off for large lookups."""
        if len(row_indices) > self.n_rows:
            return self.vectors.at(row_indices.astype(np.int64), feature)
        (values, lengths), weights = self.values_of(row_indices), np.zeros(
            len(row_indices)
        )
        matches = np.flatnonzero(
            self.feature.take(values) == feature.astype(np.int32).repeat(lengths)
        )
        weights[lengths.cumsum().searchsorted(matches, "right")] = self.weight[
            values[matches]
        ]
        return weights

    def exceeds(self, feature: int, threshold: float) -> np.ndarray:
        """Return a mask of the rows whose feature weight exceeds the threshold, which must be non-negative."""
        start, end = self.first_value[feature : feature + 2]
        offsets = self.value_offsets[start : end + 1]
        is_above = np.zeros(self.n_rows, bool)
        row_indices = self.holders[offsets[0] : offsets[-1]]
        is_above[row_indices] = (self.weight[start:end] > threshold).repeat(
            offsets[1:] - offsets[:-1]
        )
        return is_above


@dataclass(frozen=True)
class BlockLabels(PackedArrays):
    """A block's distinct labels in ascending order, and each row's index into them."""

    distinct: np.ndarray
    label_no: np.ndarray


@dataclass(frozen=True)
class SlotRowIndex(PackedArrays):
    """A block's row indices (``members``) and their sample counts (``times``), stored contiguously by slot."""

    slots: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    times: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)

    def rows_in(self, position: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and sample counts of the slot at ``position``."""
        slot_slice = slice(self.offsets[position], self.offsets[position + 1])
        return self.members[slot_slice], self.times[slot_slice]

    def take(self, positions: np.ndarray) -> SlotRowIndex:
        """Select the slots at the given positions."""
        indices = spans(self.offsets[positions], self.sizes[positions])
        return SlotRowIndex(
            self.slots[positions],
            self.sizes[positions],
            self.members[indices],
            self.times[indices],
        )

    def parts(self, positions: np.ndarray, chunk_size: float) -> Iterator[SlotRowIndex]:
        """Iterate over the slots at the given positions in chunks of about ``chunk_size`` rows."""
        bounds = run_starts(self.sizes[positions].cumsum() // chunk_size)
        return map(self.take, np.split(positions, bounds)[1:])


@dataclass(frozen=True)
class SlotBitmaps(PackedArrays):
    """A block's dense slots, each stored as a row bitmap. The remaining slots are in its ``SlotRowIndex``.

    Most rows lack any given feature, so most of a tree's sample stays in a single slot at each depth.
    ``drawn`` concatenates the per-row sample counts of each draw. Draws are shared across folds.
    """

    crowd_slots: np.ndarray
    crowd_draws: np.ndarray
    crowd_bits: np.ndarray
    drawn: np.ndarray
    row_count: np.ndarray

    def bits(self, position: int) -> np.ndarray:
        """Return the row bitmap of the slot at ``position``, in ``pack_bitmap`` format."""
        return self.crowd_bits.reshape(len(self.crowd_slots), -1)[position]

    def times(self, position: int) -> np.ndarray:
        """Return each block row's sample count in the slot at ``position``."""
        sample_counts = self._draw(self.crowd_draws[position])
        return (
            np.unpackbits(self.bits(position).view(np.uint8), count=len(sample_counts))
            * sample_counts
        )

    def seat(
        self, slots: Iterable[tuple[int, int, np.ndarray]]
    ) -> tuple[SlotRowIndex, SlotBitmaps]:
        """Store each ``(slot, draw, bits)`` of this block as a row list or, if dense, a bitmap. Drop empty slots."""
        n_rows, dense = self.row_count[0], []
        empty = np.empty(0, np.int64)
        sparse = [SlotRowIndex(empty, empty, _downcast(empty, n_rows), self.drawn[:0])]
        for slot, draw, bits in slots:
            size = int(np.bitwise_count(bits).sum())
            if size >= max(_CROWD_ROWS, _CROWD_SHARE * n_rows):
                dense.append((slot, draw, bits))
            elif size:
                rows = _downcast(get_set_bit_indices(bits), n_rows)
                sparse.append(
                    SlotRowIndex(
                        np.array([slot]), np.array([size]), rows, self._draw(draw)[rows]
                    )
                )
        slot_ids, draws = (
            np.array([entry[field] for entry in dense], np.int64) for field in (0, 1)
        )
        bits = np.array([entry[2] for entry in dense], np.uint64).ravel()
        return SlotRowIndex.concat(sparse), replace(
            self, crowd_slots=slot_ids, crowd_draws=draws, crowd_bits=bits
        )

    def _draw(self, draw_idx: int) -> np.ndarray:
        return self.drawn.reshape(-1, self.row_count[0])[draw_idx]


def pack_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean mask into 64-bit words."""
    words = np.zeros(-(-len(mask) // 64), np.uint64)
    words.view(np.uint8)[: -(-len(mask) // 8)] = np.packbits(mask)
    return words


def get_set_bit_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits in a bitmap built by ``pack_bitmap``."""
    return np.flatnonzero(np.unpackbits(words.view(np.uint8)).view(bool))


def build_row_blocks(
    rows: DataFrame, kept: Iterable[SelectedFeatures], roots: Sequence[TreeSpec]
) -> DataFrame:
    """Build one row per ``SparseBlock``, with its ``BlockLabels``, ``SlotRowIndex`` and ``SlotBitmaps``.

    ``roots`` has one tree per root slot. Each vector is stored once, however many fits and trees train on it,
    and is restricted to the union of their selected features.
    """
    is_selected = np.zeros(NUM_FEATURES, bool)
    for features in kept:
        is_selected[features.feature] = True

    def filter_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries = SparseRows.of(batch)
        columns = dict(zip(batch.schema.names, batch.columns))
        entries = entries.where(is_selected[entries.column])
        columns["indices"], columns["weights"] = entries.lists(
            entries.column, entries.value
        )
        # Copy to release the unfiltered vectors, which share their buffer with the other columns.
        return pa.concat_batches([pa.record_batch(columns)])

    def count_items(batch: pa.RecordBatch) -> int:
        return 2 * len(batch["indices"].flatten()) + len(batch) * len(roots)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.concat_batches,
            batch_by_size(
                map(filter_features, split_vector_batches(batches)),
                count_items,
                ITEMS_PER_BLOCK,
            ),
        ):
            distinct, label_no = np.unique(
                batch["label"].to_numpy(), return_inverse=True
            )
            labels = BlockLabels(distinct, _downcast(label_no, len(distinct)))
            entries = SparseRows.of(batch)
            root_slots = _sample_root_rows(
                batch["fold"].to_numpy(), batch["row_hash"].to_numpy(), roots
            )
            parts = SparseBlock.of(entries, labels), labels, *root_slots
            yield pa.record_batch(
                {
                    name: column
                    for part in parts
                    for name, column in part.columns().items()
                }
            )

    input_df = rows.select(
        "label", "indices", "weights", "fold", xxhash64("row_id").alias("row_hash")
    )
    return input_df.mapInArrow(
        pack_blocks,
        ", ".join(
            part.schema()
            for part in (SparseBlock, BlockLabels, SlotRowIndex, SlotBitmaps)
        ),
    )


def count_labels_by_slot(blocks: DataFrame, first_slot: int) -> DataFrame:
    """Return ``(slot, label, n_label)``: the row count per label for each slot from ``first_slot`` onward."""

    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for labels, row_index, bitmaps in zip(
                BlockLabels.read(batch),
                SlotRowIndex.read(batch),
                SlotBitmaps.read(batch),
            ):
                n_labels = len(labels.distinct)
                bitmap_counts = _count_bitmap_labels(labels, bitmaps, first_slot)
                for chunk in batch_by_size(
                    bitmap_counts, lambda columns: len(columns[0]), _ROWS_PER_STEP
                ):
                    yield pa.record_batch(
                        list(map(np.concatenate, zip(*chunk))), ["slot", "label", "n"]
                    )
                for chunk in row_index.parts(
                    np.flatnonzero(row_index.slots >= first_slot), _ROWS_PER_STEP
                ):
                    keys = (np.arange(len(chunk.slots)) * n_labels).repeat(
                        chunk.sizes
                    ) + labels.label_no.take(chunk.members)
                    n_keys = len(chunk.slots) * n_labels
                    codes, keys = (
                        pd.factorize(keys)
                        if n_keys > 4 * len(keys)
                        else (keys, np.arange(n_keys))
                    )
                    n = np.bincount(codes, chunk.times, len(keys)).astype(np.int64)
                    slot_idx, label_no = np.divmod(keys[n > 0], n_labels)
                    yield pa.record_batch(
                        {
                            "slot": chunk.slots[slot_idx],
                            "label": labels.distinct[label_no],
                            "n": n[n > 0],
                        }
                    )

    assignments = blocks.select(
        *BlockLabels.names(), *SlotRowIndex.names(), *SlotBitmaps.names()
    )
    partial_counts = assignments.mapInArrow(
        count_labels, "slot long, label double, n long"
    )
    return partial_counts.groupBy("slot", "label").agg(F.sum("n").alias("n_label"))


def _count_bitmap_labels(
    labels: BlockLabels, bitmaps: SlotBitmaps, first_slot: int
) -> Iterator[tuple]:
    """Yield slot, label and row count arrays for each bitmap slot from ``first_slot`` onward."""
    label_no = labels.label_no.astype(np.intp)
    for position in np.flatnonzero(bitmaps.crowd_slots >= first_slot):
        n = np.bincount(label_no, bitmaps.times(position)).astype(np.int64)
        present = np.flatnonzero(n)
        yield np.full(len(present), bitmaps.crowd_slots[position]), labels.distinct[
            present
        ], n[present]


def _sample_root_rows(
    fold: np.ndarray, row_hash: np.ndarray, roots: Sequence[TreeSpec]
) -> tuple[SlotRowIndex, SlotBitmaps]:
    """Assign each row to the root slots whose samples include it."""
    tree_by_draw = {tree.draw: tree for tree in roots}
    sample_counts = np.array(
        [tree.times_drawn(row_hash).astype(np.uint8) for tree in tree_by_draw.values()]
    )
    in_bag = [pack_bitmap(counts > 0) for counts in sample_counts]
    draw_index = {draw: i for i, draw in enumerate(tree_by_draw)}
    in_fit = {
        fit: pack_bitmap((fold != fit) | (fit == ALL_ROWS))
        for fit in {tree.held_out for tree in roots}
    }
    draws = [draw_index[tree.draw] for tree in roots]
    empty = np.empty(0, np.int64)
    samples = (
        (slot, i, in_bag[i] & in_fit[tree.held_out])
        for slot, (tree, i) in enumerate(zip(roots, draws))
    )
    return SlotBitmaps(
        empty, empty, empty, sample_counts.ravel(), np.array([len(fold)])
    ).seat(samples)


def _downcast(values: np.ndarray, max_value: int) -> np.ndarray:
    return values.astype(np.min_scalar_type(max_value))
