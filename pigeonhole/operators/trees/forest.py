"""Training, prediction and reporting for trees and forests stored as a node table.

A decision tree is treated as a single-tree forest without random sampling.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    count_distinct,
    expr,
    isnull,
    lit,
    sequence,
    transform,
)

from pigeonhole.execution import (
    MAX_BROADCAST_BYTES,
    run_concurrently,
    add_row_numbers,
    share,
    sharing,
)
from pigeonhole.functions.aggregates import deterministic_sum
from pigeonhole.functions.sparse import SparseRows
from pigeonhole.operators.configs import DecisionTree
from pigeonhole.operators.scoring import Scorer
from pigeonhole.operators.training_set import TrainingSet
from pigeonhole.operators.trees.growth import grow_trees
from pigeonhole.operators.trees.routes import KEYS_PER_TREE, traverse_trees
from pigeonhole.operators.trees.specs import (
    SplitRule,
    TreeSpec,
    tree_count,
    build_tree_specs,
)
from pigeonhole.sources.storage import materialize, scratch_tables

# Each split takes 20 bytes: a key, a feature and a threshold.
SPLITS_PER_BROADCAST = MAX_BROADCAST_BYTES // 20
_NODE_KEY_SQL = f"tree * {KEYS_PER_TREE} + node_id AS key"


def fit(
    training: TrainingSet, selection: DataFrame, configs: Sequence[DecisionTree]
) -> dict[str, DataFrame]:
    """Train the trees and return the model's only table, ``nodes``. See ``growth.grow_trees`` for its schema."""
    return {
        "nodes": grow_trees(
            training, selection, build_tree_specs(configs, training.fits)
        )
    }


def scorer(
    tables: Mapping[str, DataFrame],
    configs: Sequence[DecisionTree],
    fits: Sequence[int],
) -> Scorer:
    """Build a scorer that averages, over all trees, the class probabilities of the leaves that a row reaches."""
    nodes = tables["nodes"]
    trees = build_tree_specs(configs, fits)
    leaves = nodes.where(
        isnull("feature") | col("depth").isin({config.max_depth for config in configs})
    )
    votes = leaves.selectExpr(_NODE_KEY_SQL, "inline(classes)", "n_rows").selectExpr(
        "key", "label", "n / n_rows AS share"
    )
    splits = nodes.where("feature IS NOT NULL").selectExpr(
        _NODE_KEY_SQL, "feature", "threshold"
    )
    n_splits, n_votes = run_concurrently(
        splits.count, votes.count, spark=nodes.sparkSession
    )
    to_leaves = partial(
        _with_leaves,
        splits=splits,
        n_splits=n_splits,
        fits=fits,
        per_fit=len(trees) // len(fits),
    )
    return Scorer(
        votes,
        n_votes,
        [0] * len(configs),
        partial(_encode_leaf_keys, configs, trees),
        False,
        to_leaves,
    )


def _with_leaves(
    rows: DataFrame, splits: DataFrame, n_splits: int, fits: Sequence[int], per_fit: int
) -> DataFrame:
    """Replace each feature vector with a vector of the leaf ids it reaches, one per tree in the row's fit.

    If the splits exceed the broadcast limit, they are applied in batches by key range. Parents sort
    before their children, so a single pass over the batches routes every row to its leaves.
    """
    spark = rows.sparkSession
    first_tree = (
        array_position(lit(list(fits)), col("held_out")).cast("int") - 1
    ) * per_fit
    tree_ids = sequence(first_tree, first_tree + per_fit - 1)
    rows = rows.withColumn(
        "reached", transform(tree_ids, lambda tree_id: tree_id * KEYS_PER_TREE + 1)
    )
    if n_splits <= SPLITS_PER_BROADCAST:
        rows = traverse_trees(rows, share(spark, splits.toArrow().sort_by("key")))
    else:
        with scratch_tables(spark) as store:
            numbered = store(add_row_numbers(splits, [asc("key")], "place"))
            for start in range(0, n_splits, SPLITS_PER_BROADCAST):
                batch = numbered.where(
                    col("place").between(start, start + SPLITS_PER_BROADCAST - 1)
                ).drop("place")
                with sharing(spark, batch.toArrow().sort_by("key")) as splits_bc:
                    rows = store(traverse_trees(rows, splits_bc))
            rows = materialize(rows.drop("indices", "weights"))
    leaf_ids = transform("reached", lambda key: (key % KEYS_PER_TREE).cast("double"))
    return rows.withColumns({"indices": tree_ids, "weights": leaf_ids}).drop("reached")


def _encode_leaf_keys(
    configs: Sequence[DecisionTree],
    trees: Sequence[TreeSpec],
    held_out: int,
    leaves: SparseRows,
) -> Iterator[SparseRows]:
    """For each configuration, yield the keys of the terminal nodes that each row reaches in its trees."""
    rules = [tree.rule for tree in trees if tree.held_out == held_out]
    tree_ids = leaves.column.reshape(-1, len(rules)).astype(np.int64)
    leaf_ids = leaves.value.reshape(-1, len(rules))
    for config in configs:
        start = rules.index(SplitRule.of(config))
        n_trees = tree_count(config)
        cols = slice(start, start + n_trees)
        # A node id encodes its path in binary, so a right shift gives an ancestor.
        excess_depth = np.maximum(
            np.frexp(leaf_ids[:, cols])[1] - 1 - config.max_depth, 0
        )
        keys = (
            tree_ids[:, cols] * KEYS_PER_TREE
            + (leaf_ids[:, cols].astype(np.int64) >> excess_depth)
        ).ravel()
        yield SparseRows(
            leaves.n_rows,
            np.arange(leaves.n_rows).repeat(n_trees),
            keys,
            np.full(len(keys), 1 / n_trees),
        )


def feature_importances(nodes: DataFrame) -> DataFrame:
    """Return ``(feature, importance)``: each feature's share of a tree's impurity reduction, averaged over trees."""
    splits = nodes.where("feature IS NOT NULL")
    reduction = deterministic_sum(expr("gain * n_rows"))
    per_feature = splits.groupBy("tree", "feature").agg(reduction.alias("of_feature"))
    shares = per_feature.join(
        splits.groupBy("tree").agg(reduction.alias("of_tree")), "tree"
    )
    summed = shares.groupBy("feature").agg(
        deterministic_sum(expr("of_feature / of_tree")).alias("shares")
    )
    n_trees = splits.agg(count_distinct("tree")).scalar()
    return summed.select("feature", (col("shares") / n_trees).alias("importance"))


def portable_nodes(nodes: DataFrame) -> DataFrame:
    """Export the nodes in a flat schema that any engine can score with, with leaf class probabilities as JSON.

    Start at node 1 of each tree and go to ``left_id`` if the feature's weight is at most the
    threshold, else to ``right_id``. Predict the label with the highest sum of ``label_shares``.
    """
    shares_sql = "map_from_entries(transform(classes, class -> struct(string(class.label), class.n / n_rows)))"
    return nodes.selectExpr(
        "tree AS tree_no",
        "node_id",
        "depth",
        "feature IS NULL AS is_leaf",
        "feature",
        "threshold",
        "if(feature IS NULL, NULL, 2 * node_id) AS left_id",
        "if(feature IS NULL, NULL, 2 * node_id + 1) AS right_id",
        "n_rows",
        "gain",
        "prediction",
        f"if(feature IS NULL, to_json({shares_sql}), NULL) AS label_shares",
    )
