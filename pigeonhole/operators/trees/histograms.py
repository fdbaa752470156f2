"""Split search for binned trees, using histograms that are aggregated map-side before the shuffle.

Features are assigned round-robin to buckets (the ``lane`` column). Cells are shuffled as whole arrays, and each
bucket's task merges them incrementally, so it holds one count per cell regardless of the number of rows or tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pigeonhole.execution import share
from pigeonhole.functions.packed import batch_by_size, run_starts, segmented_cumsum
from pigeonhole.operators.trees.cells import (
    HistogramCells,
    OpenSlots,
    FeatureValueCounts,
)
from pigeonhole.operators.trees.specs import GAIN_TOLERANCE, SplitRule

CELLS_PER_STEP = 1_000_000
# Number of possible (slot, label, feature) combinations per bucket. Few of them actually occur.
_COMBINATIONS_PER_LANE = 4_000_000
_CANDIDATE_SPLITS_SCHEMA = (
    "slot long, rule long, feature long, threshold double, gain double, n_right long"
)


def leading_cuts(
    blocks: DataFrame,
    slots: OpenSlots,
    nodes: pd.DataFrame,
    rules: Sequence[SplitRule],
    resolution: int,
) -> DataFrame:
    """Return the candidates for each node's best split as ``(slot, rule, feature, threshold, gain, n_right)``."""
    spark = blocks.sparkSession
    n_tasks = spark.sparkContext.defaultParallelism
    n_buckets = n_tasks * math.ceil(
        (slots["n_drawn"] * slots["n_labels"]).sum() / _COMBINATIONS_PER_LANE / n_tasks
    )
    rule_mask = np.zeros((len(rules), len(slots["slot"])), bool)
    rule_mask[nodes["rule"], slots["slot"].searchsorted(nodes["slot"])] = True
    slots_bc = share(spark, slots)
    key_shape = (slots["n_features"].max(), len(slots.n_label), resolution + 1)

    def bin_counts(counts: FeatureValueCounts) -> HistogramCells:
        key = np.ravel_multi_index(
            (counts.place, counts.pair, resolution - counts.levels(resolution)),
            key_shape,
        )
        return HistogramCells(key, counts.n, counts.weight, counts.weight).summed()

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in map(
            HistogramCells.concat,
            batch_by_size(
                map(bin_counts, slots_bc.value.tallies(batches)), len, CELLS_PER_STEP
            ),
        ):
            buckets = (cells.key // math.prod(key_shape[1:]) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            for idx in np.split(order, run_starts(buckets[order]))[1:]:
                yield pa.record_batch(
                    {"lane": buckets[idx[:1]].astype(np.int32)}
                    | cells[idx].compact().columns()
                )

    def evaluate_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            part
            for batch in batches
            for part in zip(batch["lane"].to_pylist(), HistogramCells.read(batch))
        )
        best_splits = []
        for _, bucket in itertools.groupby(partials, itemgetter(0)):
            candidates = _find_candidate_splits(
                _merge_cells(cells.expanded() for _, cells in bucket),
                slots_bc.value,
                rule_mask,
                rules,
                resolution,
            )
            best_splits = [
                _filter_best_candidates(
                    pd.concat([*best_splits, *candidates], ignore_index=True)
                )
            ]
        yield from (
            pa.RecordBatch.from_pandas(candidates, preserve_index=False)
            for candidates in best_splits
        )

    histograms_df = blocks.mapInArrow(
        build_histograms, f"lane int, {HistogramCells.schema()}"
    ).repartitionById(n_tasks, col("lane") % n_tasks)
    return histograms_df.sortWithinPartitions("lane").mapInArrow(
        evaluate_splits, _CANDIDATE_SPLITS_SCHEMA
    )


def _merge_cells(partials: Iterable[HistogramCells]) -> HistogramCells:
    """Merge partial histograms, compacting the buffer whenever it doubles to keep both time and memory low."""
    buffer, n_pending = [], 0
    for part in partials:
        if buffer and n_pending >= max(len(buffer[0]), CELLS_PER_STEP):
            buffer = [HistogramCells.concat(buffer).merged()]
            n_pending = 0
        buffer.append(part)
        n_pending += len(part)
    return HistogramCells.concat(buffer).merged()


def _find_candidate_splits(
    cells: HistogramCells,
    slots: OpenSlots,
    rule_mask: np.ndarray,
    rules: Sequence[SplitRule],
    resolution: int,
) -> Iterator[pd.DataFrame]:
    """For each rule, yield the splits tied for their slot's best gain among the features in these cells."""
    n_levels = resolution + 1
    n_slots = len(slots["slot"])
    label_key, level_offset = np.divmod(cells.key, n_levels)
    ranks, pair_idx = np.divmod(label_key, len(slots.n_label))
    cum_counts = segmented_cumsum(cells.n, run_starts(label_key))
    n_label = slots.n_label[pair_idx]
    cell_slot = slots.slot_no[pair_idx]

    level_key = (ranks * n_slots + cell_slot) * n_levels + level_offset
    order = np.argsort(level_key, kind="stable")
    by_level = replace(cells, key=level_key)[order]
    levels = by_level.summed()
    level_starts = run_starts(by_level.key)
    feature_key, level_offset = np.divmod(levels.key, n_levels)
    feature_starts = run_starts(feature_key)
    is_lowest = np.append(feature_key[1:] != feature_key[:-1], True)
    level = resolution - level_offset
    ranks, slot_idx = np.divmod(feature_key, n_slots)
    n_right = segmented_cumsum(levels.n, feature_starts)
    n_rows = slots["n_rows"][slot_idx]
    left_max = np.where(is_lowest, 0, np.roll(levels.most, -1))

    def compute_gains(impurity: str) -> np.ndarray:
        # Sum the terms in fixed-point arithmetic so that no result depends on the other cells in the bucket.
        parent_terms = slots[f"{impurity}_terms"]
        scale = np.ldexp(1.0, np.frexp(parent_terms)[1] - 62)
        cell_scale = scale[cell_slot]

        def cumulative_delta(after: np.ndarray, before: np.ndarray) -> np.ndarray:
            after, before = (
                (_impurity_term(impurity, n) / cell_scale).astype(np.int64)
                for n in (after, before)
            )
            return (
                segmented_cumsum(
                    np.add.reduceat((after - before)[order], level_starts),
                    feature_starts,
                )
                * scale[slot_idx]
            )

        left = _weighted_impurity(
            impurity,
            n_rows - n_right,
            parent_terms[slot_idx]
            + cumulative_delta(n_label - cum_counts, n_label - cum_counts + cells.n),
        )
        right = _weighted_impurity(
            impurity, n_right, cumulative_delta(cum_counts, cum_counts - cells.n)
        )
        return (
            _weighted_impurity(impurity, slots["n_rows"], parent_terms)[slot_idx]
            - left
            - right
        ) / n_rows

    gains_by_impurity = {
        impurity: compute_gains(impurity)
        for impurity in {rule.impurity for rule in rules}
    }
    # A split must fall on a bin boundary. Zero has its own bin.
    bins = {
        n_bins: np.minimum(level * n_bins // resolution, n_bins - 2)
        for n_bins in {rule.max_bins for rule in rules}
    }
    is_edge = {
        n_bins: (is_lowest | (bin_idx > np.roll(bin_idx, -1))) & (n_right < n_rows)
        for n_bins, bin_idx in bins.items()
    }
    for rule_idx, rule in enumerate(rules):
        split_idx = np.flatnonzero(
            rule_mask[rule_idx][slot_idx]
            & is_edge[rule.max_bins]
            & (ranks < rule.num_features)
        )
        gain = gains_by_impurity[rule.impurity]
        best_gain = np.zeros(n_slots)
        np.maximum.at(best_gain, slot_idx[split_idx], gain[split_idx])
        split_idx = split_idx[
            gain[split_idx] >= best_gain[slot_idx[split_idx]] - GAIN_TOLERANCE
        ]
        # The midpoint of two adjacent doubles can round to the upper value, which must go to the right child.
        midpoint = left_max[split_idx] / 2 + levels.least[split_idx] / 2
        yield pd.DataFrame(
            {
                "slot": slots["slot"][slot_idx[split_idx]],
                "rule": rule_idx,
                "feature": slots.features(slot_idx[split_idx], ranks[split_idx]),
                "threshold": np.where(
                    midpoint < levels.least[split_idx], midpoint, left_max[split_idx]
                ),
                "gain": gain[split_idx],
                "n_right": n_right[split_idx],
            }
        )


def _filter_best_candidates(splits: pd.DataFrame) -> pd.DataFrame:
    """Keep the splits tied for each node's best gain, deduplicating equal gains by lowest feature and threshold."""
    tied = splits[
        splits["gain"]
        >= splits.groupby(["slot", "rule"])["gain"].transform("max") - GAIN_TOLERANCE
    ]
    return tied.sort_values(["feature", "threshold"]).drop_duplicates(
        ["slot", "rule", "gain"]
    )


def _impurity_term(impurity: str, n: np.ndarray) -> np.ndarray:
    return (
        np.square(n, dtype=float)
        if impurity == "gini"
        else n * np.log2(np.maximum(n, 1))
    )


def _weighted_impurity(impurity: str, n: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the impurity weighted by the row count ``n``, given the sum of the per-label impurity terms."""
    return (
        n - terms / np.maximum(n, 1)
        if impurity == "gini"
        else _impurity_term(impurity, n) - terms
    )
