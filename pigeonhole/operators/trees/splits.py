"""Find the best split of each open node using Spark aggregations over the rows' non-zero entries.

Scanning a feature's levels in descending order moves each cell's rows from the left child to the right. Both
children's impurities therefore follow from running sums of per-cell deltas, and zero entries are never read.

Binned trees have few cells per feature, which ``histograms`` sums as arrays. For unbinned trees the cell count
grows with the data, so cells are DataFrame rows here, summed by window functions that can spill to disk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

from pigeonhole.execution import share, get_shuffle_partitions
from pigeonhole.operators.training_set import TrainingSet
from pigeonhole.operators.trees.cells import OpenSlots
from pigeonhole.operators.trees.specs import GAIN_TOLERANCE, MIN_GAIN, SplitRule
from pigeonhole.sources.storage import materialize

WEIGHTS_PER_BAND = 1_000_000

# SQL templates: the term for one label's count, and the row-weighted impurity given the row count and summed terms.
_IMPURITY_TERM_SQL = {
    "gini": "double({n}) * ({n})",
    "entropy": "({n}) * log2(greatest({n}, 1))",
}
_WEIGHTED_IMPURITY_SQL = {
    "gini": "({n}) - ({terms}) / ({n})",
    "entropy": "({n}) * log2({n}) - ({terms})",
}
_CELL_AGGREGATES = ["sum(n) AS n", "min(least) AS least", "max(most) AS most"]


def compute_impurity_terms(n: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the impurity terms of label counts. Summing them over a slot's labels gives its ``*_terms``."""
    return {"gini_terms": np.square(n, dtype=float), "entropy_terms": n * np.log2(n)}


@dataclass(frozen=True)
class SplitSearch:
    """A split search over a set of rules. If ``resolution`` is None, each distinct weight is its own level.

    ``bands`` then holds range boundaries for features with too many distinct weights for one task.
    """

    rules: Sequence[SplitRule]
    resolution: int | None
    bands: DataFrame | None = None

    @classmethod
    def of(
        cls, rules: Sequence[SplitRule], training: TrainingSet, selection: DataFrame
    ) -> SplitSearch:
        """Create a search with a resolution at which every rule's bins are contiguous ranges of levels."""
        bin_counts = {rule.max_bins for rule in rules}
        if None not in bin_counts:
            return cls(rules, math.lcm(*bin_counts))
        if len(bin_counts) > 1:
            raise ValueError("Binned and unbinned trees cannot be grown together.")
        return cls(rules, None, _compute_band_edges(training, selection))

    def unbinned_cuts(
        self, cells: DataFrame, slots: DataFrame, label_counts: DataFrame
    ) -> DataFrame:
        """Return ``(slot, rule, feature, threshold, gain, n_right)`` for each candidate for a rule's best split.

        ``slots`` holds each slot's row count and impurity terms, and ``label_counts`` its row count per label.
        """
        partition_keys = ["slot", "feature"]
        if self.bands is not None:
            cells = _partition_into_bands(cells, self.bands)
            partition_keys = [*partition_keys, "band"]
        candidates = self._gains(
            self._running_sums(cells, label_counts, partition_keys).join(slots, "slot"),
            partition_keys,
        )
        stack_args = ", ".join(f"{i}, gain_{i}" for i in range(len(self.rules)))
        stack_expr = f"stack({len(self.rules)}, {stack_args}) AS (rule, gain)"
        return candidates.selectExpr(
            "slot", "feature", "threshold", "n_right", stack_expr
        )

    @property
    def _impurities(self) -> list[str]:
        return sorted({rule.impurity for rule in self.rules})

    def _running_sums(
        self, cells: DataFrame, label_counts: DataFrame, feature: list[str]
    ) -> DataFrame:
        """For a split below each level, compute the right child's row count and both children's term deltas."""

        def window_spec_sql(*keys: str) -> str:
            return f"PARTITION BY {', '.join(keys)} ORDER BY level DESC"

        def running_sum_sql(name: str, *keys: str) -> str:
            return (
                f"sum({name}) OVER ({window_spec_sql(*keys)} ROWS UNBOUNDED PRECEDING)"
            )

        running_count = f"{running_sum_sql('n', *feature, 'label')} AS moved"
        by_feature = cells.repartition(
            get_shuffle_partitions(cells.sparkSession), *feature
        )
        by_label = by_feature.selectExpr("*", running_count).join(
            label_counts, ["slot", "label"]
        )
        deltas = {}
        for name in self._impurities:
            term = _IMPURITY_TERM_SQL[name].format
            deltas[f"{name}_right"] = f"{term(n='moved')} - {term(n='moved - n')}"
            deltas[f"{name}_left"] = (
                f"{term(n='n_label - moved')} - {term(n='n_label - moved + n')}"
            )
        agg_exprs = [
            *_CELL_AGGREGATES,
            *(f"sum({delta}) AS {name}" for name, delta in deltas.items()),
        ]
        return (
            by_label.groupBy(*feature, "place", "level")
            .agg(*map(expr, agg_exprs))
            .selectExpr(
                *feature,
                "place",
                "level",
                "least AS above",
                f"lead(most, 1, 0D) OVER ({window_spec_sql(*feature)}) AS below",
                *(
                    f"{running_sum_sql(name, *feature)} AS {name}"
                    for name in ["n", *deltas]
                ),
            )
        )

    def _gains(self, running_sums: DataFrame, feature: list[str]) -> DataFrame:
        """Compute each candidate split's threshold and its impurity decrease under each rule that allows it."""

        def gain_sql(rule: SplitRule) -> str:
            cost = _WEIGHTED_IMPURITY_SQL[rule.impurity].format
            name = rule.impurity
            left = cost(n="n_rows - n", terms=f"{name}_terms + {name}_left")
            right = cost(n="n", terms=f"{name}_right")
            decrease = (
                f"{cost(n='n_rows', terms=f'{name}_terms')} - ({left}) - ({right})"
            )
            return f"if(place < {rule.num_features}, ({decrease}) / n_rows, NULL)"

        # The midpoint of two adjacent doubles may round to the upper one, which must go to the right child.
        threshold = "if(below / 2 + above / 2 < above, below / 2 + above / 2, below) AS threshold"
        gains = [f"{gain_sql(rule)} AS gain_{i}" for i, rule in enumerate(self.rules)]
        candidates = running_sums.where("n < n_rows AND abs(level) < double('inf')")
        scored = candidates.selectExpr(*feature, threshold, "n AS n_right", *gains)
        # Unbinned candidates grow with the data, so keep only each feature's best before shuffling a slot to one task.
        window = f"OVER (PARTITION BY {', '.join(feature)})"
        is_best = " OR ".join(
            f"gain_{i} >= max(gain_{i}) {window} - {GAIN_TOLERANCE}"
            for i in range(len(gains))
        )
        return scored.withColumn("leads", expr(is_best)).where("leads")


def select_best_splits(candidates: DataFrame) -> DataFrame:
    """Return ``(slot, rule, feature, threshold, gain, n_right)`` for each best split with a gain above ``MIN_GAIN``.

    Ties are broken by lowest feature, then lowest threshold.
    """
    with_best_gain = candidates.selectExpr(
        "*", "max(gain) OVER (PARTITION BY slot, rule) AS best"
    )
    top_splits = with_best_gain.where(
        f"best > {MIN_GAIN} AND gain >= best - {GAIN_TOLERANCE}"
    ).groupBy("slot", "rule")
    tie_breaker = expr("min(struct(feature, threshold, gain, n_right)) AS split")
    return top_splits.agg(tie_breaker).select("slot", "rule", "split.*")


def build_unbinned_cells(blocks: DataFrame, slots: OpenSlots) -> DataFrame:
    """Build one row per cell of the given slots, treating each distinct weight as its own level."""
    broadcast = share(blocks.sparkSession, slots)
    keys = ["slot", "feature", "place", "label", "level"]

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = broadcast.value["slot"][broadcast.value.slot_no]
        label = broadcast.value.labels[broadcast.value.label_no]
        for counts in broadcast.value.tallies(batches):
            columns = [
                slot[counts.pair],
                counts.kept.feature[counts.place],
                counts.place,
                label[counts.pair],
                counts.weight,
                counts.n,
            ]
            yield pa.record_batch(columns, [*keys, "n"])

    partial_counts = blocks.mapInArrow(
        count_cells,
        "slot long, feature int, place int, label double, level double, n long",
    )
    return (
        partial_counts.selectExpr("*", "level AS least", "level AS most")
        .groupBy(*keys)
        .agg(*map(expr, _CELL_AGGREGATES))
    )


def _compute_band_edges(
    training: TrainingSet, selection: DataFrame
) -> DataFrame | None:
    """Return ``(feature, edges)`` for high-cardinality features. The edges affect partitioning only, not results."""
    high_cardinality = selection.where(col("n_values") > WEIGHTS_PER_BAND)
    max_cardinality = high_cardinality.agg(F.max("n_values")).first()[0]
    if max_cardinality is None:
        return None
    quantiles = np.linspace(0, 1, math.ceil(max_cardinality / WEIGHTS_PER_BAND) + 1)[
        1:-1
    ].tolist()
    weights = training.cell_counts.join(
        F.broadcast(high_cardinality), "feature", "left_semi"
    ).groupBy("feature")
    return materialize(
        weights.agg(
            percentile_approx("weight", quantiles, 100 * len(quantiles)).alias("edges")
        )
    )


def _partition_into_bands(cells: DataFrame, bands: DataFrame) -> DataFrame:
    """Range-partition each feature's weights into bands that separate tasks can evaluate exactly.

    Each band receives a summary of every other band: one cell per label, at a level of plus or minus infinity.
    """
    band_expr = "coalesce(size(filter(edges, edge -> edge <= level)), 0) AS band"
    banded = cells.join(bands, "feature", "left").selectExpr(
        "* EXCEPT (edges)", band_expr, "size(edges) AS last_band"
    )
    keys = ["slot", "feature", "place", "label", "last_band"]
    band_totals = (
        banded.where("last_band > 0")
        .groupBy(*keys, "band")
        .agg(*map(expr, _CELL_AGGREGATES))
    )
    replicated = band_totals.selectExpr(
        "*", "explode(sequence(0, last_band)) AS viewer"
    ).where("viewer != band")
    level_expr = "sign(band - viewer) * double('inf') AS level"
    return banded.unionByName(
        replicated.selectExpr(*keys, "viewer AS band", level_expr, "n", "least", "most")
    )
