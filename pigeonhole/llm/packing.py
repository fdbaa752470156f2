"""Bin packing of document pieces into fixed-capacity sequences, without splitting them further.

Pieces of equal length are interchangeable, so the packing is planned for the whole corpus at once
from the length histogram, whose size depends only on the capacity. Each piece is then assigned to a
sequence by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from pigeonhole.execution import skew_aware_join
from pigeonhole.llm.documents import unwrap_rows, wrap_rows
from pigeonhole.llm.prefix_sums import with_prefix_sums, with_serial_id
from pigeonhole.sources.storage import scratch_tables

_TIEBREAK_COLUMNS = ["doc_id", "piece", "serial"]


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length pieces, from ``first_rank``, to consecutive sequences of ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    At most two pieces longer than a third of the capacity fit in a sequence, so the longest remaining one is
    paired with the longest that still fits. Smaller pieces are packed using best-fit decreasing.

    Ties are broken by ``doc_id`` and ``piece``, and duplicate rows are each packed. Rows whose length is null or
    not between 1 and the capacity get nulls in both output columns. Existing columns with those two names are
    overwritten, and all others are preserved. Empty input returns an empty result.
    """
    with scratch_tables(pieces.sparkSession) as store:
        packed = _assign_sequences(
            store(_prepare_items(pieces, capacity, lit(0).alias("phase"))), capacity
        )
    return unwrap_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def pack_in_phases(
    pieces: DataFrame,
    capacity: int,
    max_phases: int = 16,
    min_sequences: int | None = None,
) -> DataFrame:
    """Pack like :func:`pack_sequences`, but add ``phase`` and preserve the ``position`` order across phases.

    The training order is split into ``max_phases`` phases of equal token count, numbered from 0. Each is packed
    independently, with sequence ids continuing from the previous phase. A piece belongs to the phase of its first
    token, and the added ``tokens_before`` column gives its global token offset. Null positions sort first.

    Each phase may end with a partially filled sequence. Set ``min_sequences`` to reduce the number of phases
    when they would otherwise fill fewer than that many sequences each.
    """
    if max_phases < 1 or (min_sequences is not None and min_sequences < 1):
        raise ValueError("max_phases and min_sequences must be positive.")
    with scratch_tables(pieces.sparkSession) as store:
        items = store(_prepare_items(pieces, capacity, col("position")))
        n_tokens = items.agg(F.sum("length")).first()[0] or 0
        n_phases = (
            min(max(n_tokens // (min_sequences * capacity), 1), max_phases)
            if min_sequences
            else max_phases
        )
        item_offsets = with_prefix_sums(
            items, ["position", *_TIEBREAK_COLUMNS], tokens_before=col("length")
        )
        phase = call_function(
            "div", col("tokens_before") * n_phases, lit(n_tokens + 1)
        ).cast("int")
        row = col("row").withField("tokens_before", col("tokens_before"))
        packed = _assign_sequences(
            store(
                item_offsets.select(
                    phase.alias("phase"), "length", *_TIEBREAK_COLUMNS, row.alias("row")
                )
            ),
            capacity,
        )
    return unwrap_rows(
        packed, sequence_id=col("sequence_id"), offset=col("offset"), phase=col("phase")
    )


def _prepare_items(pieces: DataFrame, capacity: int, extra_column: Column) -> DataFrame:
    """Wrap each piece, add a unique serial id, and set null or out-of-range lengths to 0."""
    valid_length = when(
        col("length").between(1, capacity), col("length").cast("bigint")
    ).otherwise(0)
    return with_serial_id(
        wrap_rows(pieces, extra_column, valid_length.alias("length"), "doc_id", "piece")
    )


def _assign_sequences(items: DataFrame, capacity: int) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to materialized items. The driver collects only one histogram per phase."""
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for phase, length, count in items.groupBy("phase", "length").count().collect():
        histograms[phase][length] = count
    placements = items.sparkSession.createDataFrame(_plan_phases(histograms, capacity))
    ranked = with_prefix_sums(
        items, ["phase", "length", *_TIEBREAK_COLUMNS], rank=lit(1)
    )
    relative_rank = col("rank") - col("first_rank")
    joined = skew_aware_join(ranked, placements, ["phase", "length"], "left")
    return joined.where(
        (col("length") == 0) | relative_rank.between(0, col("count") - 1)
    ).select(
        "row",
        "phase",
        (
            col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence"))
        ).alias("sequence_id"),
        (col("offset") + relative_rank % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def _plan_phases(
    histograms: Mapping[int, Mapping[int, int]], capacity: int
) -> pa.Table:
    """Plan placements for all phases, numbering ranks and sequences consecutively across phases."""
    records, n_pieces, n_sequences = [], 0, 0
    for phase, histogram in sorted(histograms.items()):
        placements = plan_placements(histogram, capacity)
        for placement in placements:
            shifted = placement._replace(
                first_rank=placement.first_rank + n_pieces,
                first_sequence=placement.first_sequence + n_sequences,
            )
            records.append({"phase": phase, **shifted._asdict()})
        n_pieces += sum(histogram.values())
        n_sequences += max(
            (
                placement.first_sequence + placement.count // placement.per_sequence
                for placement in placements
            ),
            default=0,
        )
    return pa.Table.from_pylist(
        records, pa.schema(dict.fromkeys(["phase", *Placement._fields], pa.int64()))
    )


def assemble_sequences(packed: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: concatenated ``ids``, token count and document offsets.

    ``group_columns`` are additional columns to keep, such as ``phase``. They must be constant within a sequence.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    grouped = packed.where("sequence_id IS NOT NULL").groupBy(
        "sequence_id", *group_columns
    )
    sequences = grouped.agg(parts, F.sum("length").alias("length"))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    boundaries = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", *group_columns, ids, "length", *boundaries)


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements from a length histogram. All pieces are ranked by ascending length; length 0 is not placed."""
    sequences = _OpenSequences(histogram, capacity)
    sequences.match_large_pieces()
    sequences.fit_small_pieces()
    return sequences.placements


class _OpenSequences:
    """Bin-packing state, stored as runs ``(free_space, first_sequence, count)`` of equally full consecutive sequences."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity, self._n_opened = capacity, 0
        self._runs: list[tuple[int, int, int]] = []
        self._unplaced = {
            length: count for length, count in histogram.items() if length and count
        }
        self._next_rank, rank = {}, 0
        for length in sorted(histogram):
            self._next_rank[length], rank = rank, rank + histogram[length]

    def match_large_pieces(self) -> None:
        large_lengths = sorted(
            length for length in self._unplaced if 3 * length > self._capacity
        )
        while large_lengths:
            longest = large_lengths[-1]
            n_remaining = self._unplaced[longest]
            n_fitting = bisect_right(
                large_lengths,
                self._capacity - longest,
                hi=len(large_lengths) - (n_remaining == 1),
            )
            paired_lengths = (
                large_lengths[n_fitting - 1 : n_fitting] if n_fitting else []
            )
            count = (
                n_remaining // 2
                if paired_lengths == [longest]
                else min([n_remaining, *map(self._unplaced.get, paired_lengths)])
            )
            run = self._open(count)
            for length in [longest, *paired_lengths]:
                run = self._fill(run, length, 1)
                if not self._unplaced[length]:
                    large_lengths.pop(bisect_left(large_lengths, length))
            insort(self._runs, run)

    def fit_small_pieces(self) -> None:
        for length in sorted(self._unplaced, reverse=True):
            while n_remaining := self._unplaced[length]:
                best_fit_idx = bisect_left(self._runs, (length,))
                if best_fit_idx < len(self._runs):
                    free_space, first_sequence, count = self._runs.pop(best_fit_idx)
                else:
                    free_space, first_sequence, count = self._open(
                        max(n_remaining // (self._capacity // length), 1)
                    )
                # The best-fit sequence remains the best fit as it fills, so add as many pieces as fit at once.
                per_sequence = min(free_space // length, n_remaining)
                n_used = min(count, n_remaining // per_sequence)
                insort(
                    self._runs,
                    self._fill(
                        (free_space, first_sequence, n_used), length, per_sequence
                    ),
                )
                if n_used < count:
                    insort(
                        self._runs,
                        (free_space, first_sequence + n_used, count - n_used),
                    )

    def _open(self, count: int) -> tuple[int, int, int]:
        self._n_opened += count
        return self._capacity, self._n_opened - count, count

    def _fill(
        self, run: tuple[int, int, int], length: int, per_sequence: int
    ) -> tuple[int, int, int]:
        free_space, first_sequence, count = run
        rank = self._next_rank[length]
        self.placements.append(
            Placement(
                length,
                rank,
                count * per_sequence,
                first_sequence,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self._next_rank[length] += count * per_sequence
        self._unplaced[length] -= count * per_sequence
        return free_space - length * per_sequence, first_sequence, count
