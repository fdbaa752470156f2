"""Per-block counts of the feature values that open slots can split on.

A histogram *cell* counts the rows of one slot with a given label and quantization level of a feature. Large
slots scan only the columns of their sampled features; small slots scan only their own rows. Without random
sampling, slot bitmaps are similar across folds and split rules, so only the rows that differ are scanned.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from pigeonhole.functions.packed import (
    PackedArrays,
    batch_by_size,
    lengths_to_offsets,
    run_starts,
)
from pigeonhole.functions.sparse import NUM_FEATURES, spans
from pigeonhole.operators.selection import SelectedFeatures
from pigeonhole.operators.trees.samples import (
    SparseBlock,
    SlotBitmaps,
    BlockLabels,
    SlotRowIndex,
    get_set_bit_indices,
)

# Number of entries per chunk, sized to fit in the CPU cache.
_ENTRIES_PER_STEP = 1 << 17
# Fixed cost of a column scan for one slot, measured in entries.
_COLUMN_OVERHEAD = 10_000
# Per-block cache limits for incremental counting: the total number of counts and the number of slot bitmaps.
_REMEMBERED_COUNTS = 1 << 22
_REMEMBERED_SLOTS = 64


@dataclass(frozen=True)
class HistogramCells(PackedArrays):
    """The key, row count, minimum weight and maximum weight of each histogram cell."""

    key: np.ndarray
    n: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def __len__(self) -> int:
        return len(self.key)

    def __getitem__(self, index: np.ndarray | slice) -> HistogramCells:
        return HistogramCells(
            self.key[index], self.n[index], self.least[index], self.most[index]
        )

    def summed(self) -> HistogramCells:
        """Aggregate each run of consecutive equal keys into one cell."""
        starts = run_starts(self.key)
        cells = self[starts]
        duplicates = np.flatnonzero(self.key[1:] == self.key[:-1]) + 1
        run_idx = duplicates - np.arange(1, len(duplicates) + 1)
        np.add.at(cells.n, run_idx, self.n[duplicates])
        np.minimum.at(cells.least, run_idx, self.least[duplicates])
        np.maximum.at(cells.most, run_idx, self.most[duplicates])
        return cells

    def compact(self) -> HistogramCells:
        """Delta-encode and downcast the cells so they compress well in a shuffle. Decode with ``expanded``."""
        key_deltas = np.diff(self.key, prepend=0)
        n = self.n.astype(np.min_scalar_type(self.n.max()))
        return HistogramCells(
            key_deltas,
            n,
            self.least,
            self.most.view(np.int64) - self.least.view(np.int64),
        )

    def expanded(self) -> HistogramCells:
        max_weight = (self.most + self.least.view(np.int64)).view(np.float64)
        return HistogramCells(
            self.key.cumsum(), self.n.astype(np.int64), self.least.copy(), max_weight
        )

    def merged(self) -> HistogramCells:
        """Sort by key and aggregate into one cell per key."""
        return self[np.argsort(self.key)].summed()


@dataclass(frozen=True)
class FeatureValueCounts:
    """Row counts ``n`` for one fit, by slot-label ``pair``, feature rank (``place``) and ``weight``."""

    kept: SelectedFeatures
    pair: np.ndarray
    place: np.ndarray
    weight: np.ndarray
    n: np.ndarray

    def levels(self, resolution: int) -> np.ndarray:
        """Quantize each weight into ``resolution`` log-spaced steps between its feature's minimum and maximum.

        A log scale suits term frequencies, where 1 versus 2 matters more than 50 versus 60.
        """
        with np.errstate(divide="ignore", invalid="ignore"):
            low = np.log(self.kept.least)
            high = np.log(self.kept.high)
            scaled = np.fmax(
                (np.log(self.weight) - low[self.place]) / (high - low)[self.place], 0
            ).clip(max=1)
        # The epsilon keeps rounding error in the logarithm from changing the level of a weight exactly on a boundary.
        return (scaled * resolution + 1e-9).astype(np.int32)


class ValueCounter:
    """Counts values in subsets of a block's rows incrementally, starting from the most similar cached subset."""

    def __init__(self, block: SparseBlock) -> None:
        self.block = block
        cache_size = min(
            _REMEMBERED_SLOTS, 1 + _REMEMBERED_COUNTS // max(len(block.feature), 1)
        )
        self._members = np.zeros((cache_size, -(-block.n_rows // 64)), np.uint64)
        self._counts = [np.zeros(len(block.feature), np.int32)] * cache_size
        self._n_counted = 0

    def count(self, bitmap: np.ndarray) -> np.ndarray:
        """Count the occurrences of each of the block's values among the rows set in ``bitmap``."""
        distance = np.bitwise_count(self._members ^ bitmap).sum(axis=1)
        if distance[nearest := distance.argmin()] < np.bitwise_count(bitmap).sum():
            cached_bitmap = self._members[nearest]
            counts = self._counts[nearest].copy()
            self._add(counts, get_set_bit_indices(bitmap & ~cached_bitmap), 1)
            self._add(counts, get_set_bit_indices(cached_bitmap & ~bitmap), -1)
        else:
            self._add(
                counts := np.zeros_like(self._counts[0]), get_set_bit_indices(bitmap), 1
            )
        oldest = self._n_counted % len(self._counts)
        self._members[oldest], self._counts[oldest] = bitmap, counts
        self._n_counted += 1
        return counts

    def _add(self, counts: np.ndarray, row_idx: np.ndarray, sign: int) -> None:
        chunk_size = 1 + _ENTRIES_PER_STEP * self.block.n_rows // len(self.block.values)
        for start in range(0, len(row_idx), chunk_size):
            value_ids, _ = self.block.values_of(row_idx[start : start + chunk_size])
            np.add.at(counts, value_ids.astype(np.intp), np.int32(sign))


class OpenSlots:
    """The slots that a pass may split and their slot-label *pairs*, both indexed in sorted order.

    ``slots`` holds each slot's fit, feature sample, row count and impurity terms; ``totals`` holds its label counts.
    """

    def __init__(
        self,
        slots: pd.DataFrame,
        totals: pd.DataFrame,
        kept: Mapping[int, SelectedFeatures],
    ) -> None:
        self._columns = {
            name: column.to_numpy()
            for name, column in slots.sort_values("slot").items()
        }
        self._kept = {fit: kept[fit] for fit in slots["held_out"].unique()}
        pairs = totals[totals["slot"].isin(slots["slot"])]
        self.slot_no = self["slot"].searchsorted(pairs["slot"])
        self.n_label = pairs["n_label"].to_numpy()
        self.labels, self.label_no = np.unique(
            pairs["label"].to_numpy(), return_inverse=True
        )

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name]

    def features(self, slot_idx: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Look up the feature at each rank in the corresponding slot's feature selection."""
        features = np.empty(len(slot_idx), np.int64)
        fits = self["held_out"][slot_idx]
        for fit, selected in self._kept.items():
            features[fits == fit] = selected.feature[ranks[fits == fit]]
        return features

    def tallies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[FeatureValueCounts]:
        """Yield value counts for batches of blocks. Weights for one pair and feature are contiguous and ascending."""
        pair_keys = self.slot_no * len(self.labels) + self.label_no
        for batch in batches:
            components = (
                component.read(batch)
                for component in (SparseBlock, BlockLabels, SlotRowIndex, SlotBitmaps)
            )
            for block, labels, slot_rows, bitmaps in zip(*components):
                if not len(block.values):
                    continue
                label_idx = self.labels.searchsorted(labels.distinct)[block.value_label]
                counter = ValueCounter(block)
                for fit, selected in self._kept.items():
                    ranks = selected.places(block.feature)
                    ranks[ranks < 0] = NUM_FEATURES
                    bitmap_counts = self._count_crowds(counter, bitmaps, fit, ranks)
                    counts = itertools.chain(
                        bitmap_counts, self._count(block, slot_rows, fit, ranks)
                    )
                    for chunk in batch_by_size(
                        counts, lambda arrays: len(arrays[0]), _ENTRIES_PER_STEP
                    ):
                        slot_idx, value_ids, n = map(np.concatenate, zip(*chunk))
                        pair_idx = _find_key_positions(
                            pair_keys,
                            slot_idx * len(self.labels) + label_idx[value_ids],
                        )
                        yield FeatureValueCounts(
                            selected,
                            pair_idx,
                            ranks[value_ids],
                            block.weight[value_ids],
                            n,
                        )

    def _open_in(self, fit: int, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``slots`` that are open in a fit, and slot indices valid only at those positions."""
        slot_idx = self["slot"].searchsorted(slots).clip(max=len(self["slot"]) - 1)
        return (
            np.flatnonzero(
                (self["slot"][slot_idx] == slots) & (self["held_out"][slot_idx] == fit)
            ),
            slot_idx,
        )

    def _count_crowds(
        self, counter: ValueCounter, bitmaps: SlotBitmaps, fit: int, ranks: np.ndarray
    ) -> Iterator[tuple]:
        """Yield slot indices, value ids and row counts for the bitmap-encoded slots of one fit."""
        open_positions, slot_indices = self._open_in(fit, bitmaps.crowd_slots)
        for position, slot_idx in zip(open_positions, slot_indices[open_positions]):
            row_weights = bitmaps.times(position)
            if (
                self["n_drawn"][slot_idx] == self["n_features"][slot_idx]
                and row_weights.max() == 1
            ):
                counts = counter.count(bitmaps.bits(position))
                value_ids = np.flatnonzero(
                    (counts > 0) & (ranks < self["n_features"][slot_idx])
                )
                n = counts[value_ids].astype(np.int64)
            else:
                value_ids, n = _count_columns(
                    counter.block,
                    self._kept[fit].feature[self._drawn_places(slot_idx)],
                    row_weights,
                )
            yield np.full(len(value_ids), slot_idx), value_ids, n

    def _count(
        self, block: SparseBlock, slot_rows: SlotRowIndex, fit: int, ranks: np.ndarray
    ) -> Iterator[tuple]:
        """Like ``_count_crowds``, for slots stored as row lists. Each uses the cheaper of a column or row scan."""
        positions, slot_idx = self._open_in(fit, slot_rows.slots)
        if not len(positions):
            return
        features = self._kept[fit].feature
        entries_per_row = len(block.values) / block.n_rows
        start = block.first_value[features]
        end = block.first_value[features + 1]
        entry_offsets = lengths_to_offsets(
            block.value_offsets[end] - block.value_offsets[start]
        )
        n_features = self["n_features"][slot_idx[positions]]
        n_sampled = self["n_drawn"][slot_idx[positions]]
        column_scan_cost = (
            entry_offsets[n_features] * n_sampled / n_features + _COLUMN_OVERHEAD
        )
        use_column_scan = (
            2 * slot_rows.sizes[positions] * entries_per_row > column_scan_cost
        )
        for position in positions[use_column_scan]:
            (row_idx, weights), row_weights = slot_rows.rows_in(position), np.zeros(
                block.n_rows, slot_rows.times.dtype
            )
            row_weights[row_idx] = weights
            value_ids, n = _count_columns(
                block, features[self._drawn_places(slot_idx[position])], row_weights
            )
            yield np.full(len(value_ids), slot_idx[position]), value_ids, n
        for chunk in slot_rows.parts(
            positions[~use_column_scan], _ENTRIES_PER_STEP / entries_per_row
        ):
            yield self._count_rows(block, chunk, ranks)

    def _drawn_places(self, slot_idx: int) -> np.ndarray:
        """Return the ranks of a slot's sampled features: those that ``specs.draw_feature_permutations`` puts first."""
        inverse = pow(
            int(self["stride"][slot_idx]), -1, int(self["n_features"][slot_idx])
        )
        return (
            (np.arange(self["n_drawn"][slot_idx]) - self["start"][slot_idx])
            * inverse
            % self["n_features"][slot_idx]
        )

    def _count_rows(
        self, block: SparseBlock, slot_rows: SlotRowIndex, ranks: np.ndarray
    ) -> tuple:
        slot_idx, (value_ids, lengths) = self["slot"].searchsorted(
            slot_rows.slots
        ), block.values_of(slot_rows.members)
        row_idx = np.arange(len(lengths)).repeat(lengths)
        if (self["n_drawn"][slot_idx] < self["n_features"][slot_idx]).any():
            n_entries = _run_sums(lengths, slot_rows.offsets[:-1])
            permuted_ranks = self["stride"][slot_idx].repeat(n_entries) * ranks.take(
                value_ids
            )
            permuted_ranks += self["start"][slot_idx].repeat(n_entries)
            permuted_ranks %= self["n_features"][slot_idx].repeat(n_entries)
            sampled = np.flatnonzero(
                permuted_ranks < self["n_drawn"][slot_idx].repeat(n_entries)
            )
            value_ids = value_ids[sampled]
            row_idx = row_idx[sampled]
        # Pack each entry's slot, value id (32 bits) and row weight (8 bits) into one key so a plain sort groups them.
        keys = (slot_idx.repeat(slot_rows.sizes) << 40 | slot_rows.times)[
            row_idx
        ] | value_ids.astype(np.int64) << 8
        keys.sort()
        starts = run_starts(keys >> 8)
        group_keys = keys[starts]
        n = _run_sums(keys & 0xFF, starts)
        slot_idx = group_keys >> 40
        value_ids = group_keys >> 8 & 0xFFFFFFFF
        selected = np.flatnonzero(ranks[value_ids] < self["n_features"][slot_idx])
        return slot_idx[selected], value_ids[selected], n[selected]


def _count_columns(
    block: SparseBlock, features: np.ndarray, row_weights: np.ndarray
) -> tuple:
    """Return a slot's value ids and counts for ``features``. ``row_weights`` is each row's multiplicity in the slot."""
    start = block.first_value[features]
    end = block.first_value[features + 1]
    offsets = block.value_offsets
    value_ids = spans(start, end - start)
    row_idx = block.holders[spans(offsets[start], offsets[end] - offsets[start])]
    n = _run_sums(
        row_weights.take(row_idx).astype(np.int64),
        lengths_to_offsets(offsets[value_ids + 1] - offsets[value_ids])[:-1],
    )
    nonzero = np.flatnonzero(n)
    return value_ids[nonzero], n[nonzero]


def _run_sums(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(counts)
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _find_key_positions(sorted_keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's position in ``sorted_keys``, using a lookup table if the targets span a narrow range."""
    if not len(targets) or np.ptp(targets) > len(targets):
        return sorted_keys.searchsorted(targets)
    return sorted_keys.searchsorted(np.arange(targets.min(), targets.max() + 1))[
        targets - targets.min()
    ]
