"""Route rows from their current tree nodes to the child nodes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pigeonhole.functions.packed import lengths_to_offsets
from pigeonhole.functions.sparse import SparseRows, split_vector_batches, spans
from pigeonhole.operators.trees.samples import (
    SparseBlock,
    SlotBitmaps,
    SlotRowIndex,
    pack_bitmap,
)

# A stored node's key is its tree id * KEYS_PER_TREE + node_id.
KEYS_PER_TREE = 1 << 32
# At or above this row count, scanning a feature's column is faster than a per-row lookup.
_MIN_ROWS_FOR_COLUMN_LOOKUP = 128


@dataclass(frozen=True)
class RoutingTable:
    """The splits chosen in one training pass for slots from ``first_slot`` onward, sorted by ``slot``.

    Rows at or below a split's threshold go to slot ``left``, and the rest go to ``left + 1``. A slot has one
    entry per distinct split chosen by its trees, and none if it is a leaf in all of them.
    """

    first_slot: int
    slot: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    def apply(
        self, block: SparseBlock, row_index: SlotRowIndex, bitmaps: SlotBitmaps
    ) -> tuple[SlotRowIndex, SlotBitmaps]:
        """Replace each slot processed in this pass with its children that are non-empty in the block."""
        sparse_slots, bitmaps = bitmaps.seat(self._move_crowds(block, bitmaps))
        return (
            SlotRowIndex.concat([self._move_lists(block, row_index), sparse_slots]),
            bitmaps,
        )

    def _move_crowds(
        self, block: SparseBlock, bitmaps: SlotBitmaps
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        starts, ends = (
            self.slot.searchsorted(bitmaps.crowd_slots, side)
            for side in ("left", "right")
        )
        for position, (slot, draw) in enumerate(
            zip(bitmaps.crowd_slots, bitmaps.crowd_draws)
        ):
            bits = bitmaps.bits(position)
            if slot < self.first_slot:
                yield slot, draw, bits
            for split_idx in range(starts[position], ends[position]):
                goes_right = pack_bitmap(
                    block.exceeds(self.feature[split_idx], self.threshold[split_idx])
                )
                yield self.left[split_idx], draw, bits & ~goes_right
                yield self.left[split_idx] + 1, draw, bits & goes_right

    def _move_lists(self, block: SparseBlock, row_index: SlotRowIndex) -> SlotRowIndex:
        starts = self.slot.searchsorted(row_index.slots, "left")
        n_splits = self.slot.searchsorted(row_index.slots, "right") - starts
        splits = spans(starts, n_splits)
        positions = np.arange(len(starts)).repeat(n_splits)
        is_large = row_index.sizes[positions] >= _MIN_ROWS_FOR_COLUMN_LOOKUP
        small_slots = row_index.take(positions[~is_large])
        small_splits = splits[~is_large]
        row_splits = small_splits.repeat(small_slots.sizes)
        weights = block.weights_at(small_slots.members, self.feature[row_splits])
        routed = [
            (
                small_slots.members,
                small_slots.times,
                weights > self.threshold[row_splits],
            )
        ]
        for position, split_idx in zip(positions[is_large], splits[is_large]):
            rows, counts = row_index.rows_in(position)
            routed.append(
                (
                    rows,
                    counts,
                    block.exceeds(
                        self.feature[split_idx], self.threshold[split_idx]
                    ).take(rows),
                )
            )

        rows, counts, goes_right = map(np.concatenate, zip(*routed))
        left = self.left[np.append(small_splits, splits[is_large])]
        sizes = np.append(small_slots.sizes, row_index.sizes[positions[is_large]])
        right_idx = np.flatnonzero(goes_right)
        n_right = np.diff(right_idx.searchsorted(lengths_to_offsets(sizes)))
        sides = (left, sizes - n_right, ~goes_right), (left + 1, n_right, right_idx)
        children = [
            SlotRowIndex(slots[n > 0], n[n > 0], rows[indexer], counts[indexer])
            for slots, n, indexer in sides
        ]
        return SlotRowIndex.concat(
            [
                row_index.take(np.flatnonzero(row_index.slots < self.first_slot)),
                *children,
            ]
        )


def route_blocks(blocks: DataFrame, broadcast_routes: Broadcast) -> DataFrame:
    """Apply a broadcast ``RoutingTable`` to each block's ``SlotRowIndex`` and ``SlotBitmaps``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, parts in enumerate(
                zip(
                    SparseBlock.read(batch),
                    SlotRowIndex.read(batch),
                    SlotBitmaps.read(batch),
                )
            ):
                row_index, bitmaps = broadcast_routes.value.apply(*parts)
                input_columns = dict(
                    zip(batch.schema.names, batch.slice(row, 1).columns)
                )
                yield pa.record_batch(
                    input_columns | row_index.columns() | bitmaps.columns()
                )

    return blocks.mapInArrow(route_batches, blocks.schema)


def traverse_trees(df: DataFrame, broadcast_splits: Broadcast) -> DataFrame:
    """Advance the node keys in ``reached`` until no split applies. The broadcast splits must be sorted by key."""

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, feature, threshold = (
            column.to_numpy() for column in broadcast_splits.value.columns
        )
        child_keys = (keys + keys % KEYS_PER_TREE).repeat(2) + np.tile(
            [0, 1], len(keys)
        )
        key_index = pd.Index(keys)
        child_splits = key_index.get_indexer(child_keys)
        for batch in split_vector_batches(batches):
            vectors = SparseRows.of(batch)
            nodes = SparseRows.of_lists(batch["reached"], batch["reached"])
            node_keys = nodes.column
            for _, chunk in nodes.chunks(np.diff(nodes.offsets())):
                split_idx = key_index.get_indexer(node_keys[chunk])
                active = np.flatnonzero(split_idx >= 0) + chunk.start
                split_idx = split_idx[split_idx >= 0]
                while len(active):
                    child = 2 * split_idx + (
                        vectors.at(nodes.row[active], feature[split_idx])
                        > threshold[split_idx]
                    )
                    split_idx = child_splits[child]
                    finished = np.flatnonzero(split_idx < 0)
                    node_keys[active[finished]] = child_keys[child[finished]]
                    active = active[split_idx >= 0]
                    split_idx = split_idx[split_idx >= 0]
            yield batch.set_column(
                batch.schema.get_field_index("reached"),
                "reached",
                *nodes.lists(node_keys),
            )

    return df.mapInArrow(traverse_batches, df.schema.toNullable())
