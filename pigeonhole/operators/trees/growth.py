"""Joint training of many trees, with one pass over the rows per batch of open nodes.

Nodes of different trees that contain the same rows, such as when configurations agree on all ancestor
splits, share a *slot* and are counted once. Each row block keeps its slot assignments between passes.

Each pass processes the most recently opened slots up to a size limit, which normally covers a full level
of all trees. This bounds the data collected or broadcast at once, regardless of tree size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from pigeonhole.execution import cached, sharing
from pigeonhole.operators.selection import SelectedFeatures, collect_selection
from pigeonhole.operators.training_set import TrainingSet
from pigeonhole.operators.trees.cells import OpenSlots
from pigeonhole.operators.trees.histograms import leading_cuts
from pigeonhole.operators.trees.routes import RoutingTable, route_blocks
from pigeonhole.operators.trees.samples import count_labels_by_slot, build_row_blocks
from pigeonhole.operators.trees.specs import TreeSpec, draw_feature_permutations
from pigeonhole.operators.trees.splits import (
    SplitSearch,
    select_best_splits,
    compute_impurity_terms,
    build_unbinned_cells,
)
from pigeonhole.sources.storage import materialize, scratch_tables

# Limit on nodes plus slot-label pairs per pass. Each takes under 100 bytes when collected or broadcast.
ITEMS_PER_PASS = 500_000
# Checkpoint rows and their slots at least this often. In between they are cached, and recomputed if the cache is lost.
PASSES_PER_CHECKPOINT = 6
# Write one file per block so Parquet doesn't buffer many blocks at once.
_BLOCK_FILES = {
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}


def grow_trees(
    training: TrainingSet, selection: DataFrame, trees: Sequence[TreeSpec]
) -> DataFrame:
    """Grow the trees and return one row per node.

    The columns are ``tree``, ``node_id`` (the root is 1, and node i has children 2i and 2i + 1) and
    ``depth``; ``feature``, ``threshold`` and ``gain``, which are null for leaves; and ``n_rows``,
    ``prediction`` and ``classes`` (row counts per label).

    Thresholds are unscaled weights: min-max scaling preserves value order, so it doesn't affect splits.
    """
    spark = training.spark
    search = SplitSearch.of(
        list(dict.fromkeys(tree.rule for tree in trees)), training, selection
    )
    frontier = _OpenNodeStack(training, trees, search)
    finished = _FinishedNodeBuffer(spark)
    selected_features = collect_selection(selection)
    with ExitStack() as scratch, ExitStack() as broadcasts, ExitStack() as cache:
        blocks = _checkpoint(
            build_row_blocks(training.rows, selected_features.values(), frontier.roots),
            scratch,
        )
        lineage: list[RoutingTable] = []
        while not (nodes := frontier.take()).empty:
            with cache.pop_all():
                if (
                    len(lineage) >= PASSES_PER_CHECKPOINT
                    or sum(len(table.slot) for table in lineage) > ITEMS_PER_PASS
                ):
                    blocks, lineage = _checkpoint(blocks, scratch), []
                    broadcasts.close()
                elif lineage:
                    blocks = cache.enter_context(cached(blocks, "*"))
                totals, splits = _examine(blocks, nodes, search, selected_features)
            evaluated_nodes = nodes.merge(splits, on=["slot", "tree"], how="left")
            finished.add(evaluated_nodes, totals)
            lineage.append(frontier.split(evaluated_nodes, totals))
            blocks = route_blocks(
                blocks, broadcasts.enter_context(sharing(spark, lineage[-1]))
            )
    return finished.table()


def _checkpoint(rows: DataFrame, scratch: ExitStack) -> DataFrame:
    """Checkpoint rows as the only table in ``scratch``, deleting the previous one once the write completes."""
    with scratch.pop_all():
        return scratch.enter_context(scratch_tables(rows.sparkSession))(
            rows, **_BLOCK_FILES
        )


def _examine(
    rows: DataFrame,
    nodes: pd.DataFrame,
    search: SplitSearch,
    kept: Mapping[int, SelectedFeatures],
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Run one pass and return the row counts per slot and label, and the best split of each node that has one."""
    totals = (
        count_labels_by_slot(rows, int(nodes["slot"].min()))
        .toArrow()
        .to_pandas()
        .sort_values(["slot", "label"])
    )

    terms = pd.DataFrame(
        {
            "n_rows": totals["n_label"],
            "n_labels": 1,
            **compute_impurity_terms(totals["n_label"].to_numpy()),
        }
    )
    impure_slots = terms.groupby(totals["slot"]).sum().query("n_labels > 1")
    splittable = nodes[
        (nodes["depth"] < nodes["max_depth"]) & nodes["slot"].isin(impure_slots.index)
    ]
    if splittable.empty:
        return totals, splittable[["slot", "tree"]].assign(
            feature=0, threshold=0.0, gain=0.0, n_right=0
        )
    # Sample each slot's features using the tree with the most features. The other trees reuse its histogram cells.
    widest = splittable.sort_values("n_features").drop_duplicates("slot", keep="last")
    slots = (
        widest[["slot", "held_out", "n_features", "n_drawn"]]
        .assign(**draw_feature_permutations(widest))
        .join(impure_slots, on="slot")
    )
    open_slots = OpenSlots(slots, totals, kept)
    if search.resolution:
        candidates = leading_cuts(
            rows, open_slots, splittable, search.rules, search.resolution
        )
    else:
        lookup_dfs = (
            _broadcast_if_small(rows.sparkSession, pdf) for pdf in (slots, totals)
        )
        candidates = search.unbinned_cuts(
            build_unbinned_cells(rows, open_slots), *lookup_dfs
        )
    best_splits = splittable[["slot", "tree", "rule"]].merge(
        select_best_splits(candidates).toArrow().to_pandas(), on=["slot", "rule"]
    )
    return totals, best_splits.drop(columns="rule")


def _pandas_to_spark(spark: SparkSession, rows: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def _broadcast_if_small(spark: SparkSession, rows: pd.DataFrame) -> DataFrame:
    """Convert to Spark and broadcast up to ``ITEMS_PER_PASS`` rows. Only a node with more labels exceeds that."""
    return (
        broadcast(_pandas_to_spark(spark, rows))
        if len(rows) <= ITEMS_PER_PASS
        else _pandas_to_spark(spark, rows)
    )


class _OpenNodeStack:
    """Stack of open nodes, ordered by slot. It holds at most about one batch of nodes per depth."""

    def __init__(
        self, training: TrainingSet, trees: Sequence[TreeSpec], search: SplitSearch
    ) -> None:
        tree_by_sample = {tree.sample: tree for tree in trees}
        self.roots = list(tree_by_sample.values())
        self._n_slots = len(self.roots)
        self._trees = pd.DataFrame(
            {
                "rule": search.rules.index(tree.rule),
                "held_out": tree.held_out,
                "max_depth": tree.max_depth,
                "n_features": tree.rule.num_features,
                "n_drawn": tree.rule.features_per_node,
                "salt": tree.salt,
            }
            for tree in trees
        )
        slot_by_sample = {sample: slot for slot, sample in enumerate(tree_by_sample)}
        self._open = (
            pd.DataFrame(
                {
                    "slot": slot_by_sample[tree.sample],
                    "tree": tree_id,
                    "most_labels": training.n_labels[tree.held_out],
                }
                for tree_id, tree in enumerate(trees)
            )
            .assign(node_id=1, depth=0)
            .sort_values("slot")
        )

    def take(self) -> pd.DataFrame:
        """Pop the nodes for the next pass and return them joined with their tree settings."""
        nodes = self._open.join(self._trees, on="tree")
        item_counts = 1 + nodes["most_labels"] * ~nodes["slot"].duplicated()
        items_above = item_counts.sum() - item_counts.cumsum()
        in_batch = nodes["slot"] >= nodes["slot"][items_above < ITEMS_PER_PASS].min()
        self._open = self._open[~in_batch]
        return nodes[in_batch]

    def split(self, nodes: pd.DataFrame, totals: pd.DataFrame) -> RoutingTable:
        """Push the children of split nodes and return their routes. Identical splits of a slot share child slots."""
        parents = nodes.dropna().astype({"feature": np.int64, "n_right": np.int64})
        parents["left"] = (
            self._n_slots
            + 2 * parents.groupby(["slot", "feature", "threshold"]).ngroup()
        )
        sizes = (
            parents["slot"].map(totals.groupby("slot")["n_label"].sum())
            - parents["n_right"],
            parents["n_right"],
        )
        parents["depth"] += 1
        # A child's number of labels is bounded by its row count and by its parent's number of labels.
        max_labels = (
            np.minimum(n, parents["slot"].map(totals.groupby("slot").size()))
            for n in sizes
        )
        children = [
            parents.assign(
                slot=parents["left"] + side,
                node_id=2 * parents["node_id"] + side,
                most_labels=n,
            )
            for side, n in enumerate(max_labels)
        ]
        open_nodes = [
            self._open,
            *(pdf[self._open.columns] for pdf in children if len(pdf)),
        ]
        self._open = pd.concat(open_nodes, ignore_index=True).sort_values("slot")
        splits = parents.drop_duplicates("left").sort_values("left")
        self._n_slots += 2 * len(splits)
        columns = {
            name: splits[name].to_numpy()
            for name in ("slot", "feature", "threshold", "left")
        }
        return RoutingTable(first_slot=nodes["slot"].min(), **columns)


class _FinishedNodeBuffer:
    """Buffer of finished nodes, flushed to storage once it exceeds ``ITEMS_PER_PASS`` items."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._held: list[tuple[pd.DataFrame, pd.DataFrame]] = []
        self._written: list[DataFrame] = []

    def add(self, new_nodes: pd.DataFrame, totals: pd.DataFrame) -> None:
        if (
            sum(len(nodes) + len(counts) for nodes, counts in self._held)
            > ITEMS_PER_PASS
        ):
            self._written.append(materialize(self._described()))
            self._held = []
        self._held.append(
            (
                new_nodes[
                    ["slot", "tree", "node_id", "depth", "feature", "threshold", "gain"]
                ],
                totals,
            )
        )

    def table(self) -> DataFrame:
        return reduce(DataFrame.union, self._written, self._described())

    def _described(self) -> DataFrame:
        nodes, totals = (
            _pandas_to_spark(self._spark, pd.concat(parts))
            for parts in zip(*self._held)
        )
        class_counts = totals.groupBy("slot").agg(
            expr("sum(n_label) AS n_rows"),
            expr("sort_array(collect_list(struct(label, n_label AS n))) AS classes"),
        )
        return nodes.join(class_counts, "slot").selectExpr(
            *(
                f"int({name}) AS {name}"
                for name in ("tree", "node_id", "depth", "feature")
            ),
            "threshold",
            "gain",
            "n_rows",
            "get(classes.label, int(array_position(classes.n, array_max(classes.n))) - 1) AS prediction",
            "classes",
        )
