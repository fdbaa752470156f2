"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007), run within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pigeonhole.llm.arrays import sliding_int_view

# A difference cover: every residue modulo PERIOD is the difference of two of its members.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest offset that shifts both into the cover.
_COMMON_COVER_OFFSET = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)


class _PartialOrder:
    """Suffixes sorted by the keys applied so far. ``heads`` marks the start of each group of tied suffixes."""

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        self.suffixes, keys = suffixes[order], keys[order]
        self.heads = np.ones(len(suffixes) + 1, dtype=bool)
        self.heads[1:-1] = keys[1:] != keys[:-1]
        self.tied = np.flatnonzero(~(self.heads[:-1] & self.heads[1:]))

    def tied_suffixes(self) -> np.ndarray:
        return self.suffixes[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Break ties using an additional 32-bit sort key for each tied suffix."""
        tied = self.tied
        keys = np.cumsum(self.heads[tied]) << 32 | keys
        order = np.argsort(keys)
        self.suffixes[tied], keys = self.suffixes[tied[order]], keys[order]
        self.heads[tied[1:]] = keys[1:] != keys[:-1]
        self.tied = tied[~(self.heads[tied] & self.heads[tied + 1])]


class SuffixSorter:
    """Builds a text's suffix array one bucket at a time.

    Only suffixes in the difference cover sample are ranked up front. Two suffixes that share their first
    ``PERIOD`` bytes are then ordered by a single rank comparison, however long their common prefix is.
    """

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        padded = np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)])
        self._eights = sliding_int_view(padded, ">u8")
        self._fours = sliding_int_view(padded, ">u4")
        sample = np.add.outer(
            np.arange(0, self._size + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._slot_in_period = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
        # Positions past the end rank lowest, furthest first, so a suffix sorts before any it is a prefix of.
        self._ranks = (self._size + 2 * PERIOD - 1 - sample).astype(np.int32)
        self._sorted_sample = self._rank_sample(sample[sample < self._size])

    def buckets(self, suffixes: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffixes in sorted order, one bucket at a time. Equal 8-byte prefixes share a bucket."""
        n_buckets = len(suffixes) // bucket_size + 1
        splitters = self._sorted_sample[
            np.arange(1, n_buckets) * len(self._sorted_sample) // n_buckets
        ]
        bucket_ids = np.searchsorted(
            self._leading(splitters), self._leading(suffixes)
        ).astype(np.int32)
        for bucket_id in range(n_buckets):
            if len(bucket := suffixes[bucket_ids == bucket_id]):
                yield self._resolve_long_ties(self._sort_by_period(bucket))

    def agrees_with_previous(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first ``length`` bytes (at least 8) with the previous one."""
        prefixes = self._eights[suffixes]
        match_indices = np.flatnonzero(prefixes[1:] == prefixes[:-1]) + 1
        for depth in [*range(8, length - 8, 8), length - 8]:
            match_indices = match_indices[
                self._eights[suffixes[match_indices] + depth]
                == self._eights[suffixes[match_indices - 1] + depth]
            ]
        is_match = np.zeros(len(suffixes), dtype=bool)
        is_match[match_indices] = True
        return is_match

    def _leading(self, suffixes: np.ndarray) -> np.ndarray:
        return self._eights[suffixes].astype(np.uint64)

    def _slots(self, sample_positions: np.ndarray) -> np.ndarray:
        return (
            sample_positions // PERIOD * len(DIFFERENCE_COVER)
            + self._slot_in_period[sample_positions % PERIOD]
        )

    def _sort_by_period(self, suffixes: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(suffixes, self._leading(suffixes))
        for depth in range(8, PERIOD, 4):
            order.refine(self._fours[order.tied_suffixes() + depth])
        return order

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling. Offsets are multiples of the period, so lookups stay in the sample."""
        order = self._sort_by_period(sample)
        depth = PERIOD
        pending = np.arange(len(sample))
        while len(pending):
            group_starts = np.maximum.accumulate(
                np.where(order.heads[pending], pending, 0)
            )
            self._ranks[self._slots(order.suffixes[pending])] = (
                group_starts + 2 * PERIOD
            )
            pending = order.tied
            order.refine(self._ranks[self._slots(order.tied_suffixes() + depth)])
            depth *= 2
        return order.suffixes

    def _resolve_long_ties(self, order: _PartialOrder) -> np.ndarray:
        """Quicksort all tied groups at once, comparing each suffix with its group's pivot by sample rank."""
        rng = np.random.default_rng(0)
        while len(suffixes := order.tied_suffixes()):
            group_starts = np.flatnonzero(order.heads[order.tied])
            group_sizes = np.diff(group_starts, append=len(suffixes))
            pivots = np.repeat(
                suffixes[group_starts + rng.integers(group_sizes)], group_sizes
            )
            offsets = _COMMON_COVER_OFFSET[suffixes % PERIOD, pivots % PERIOD]
            suffix_ranks = self._ranks[self._slots(suffixes + offsets)]
            pivot_ranks = self._ranks[self._slots(pivots + offsets)]
            order.refine(np.sign(suffix_ranks - pivot_ranks) + 1)
        return order.suffixes
