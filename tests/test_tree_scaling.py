"""Tests that tree training and inference scale with rows, folds and trees, and that optimizations preserve results."""

import random

import numpy as np
import pytest

from pigeonhole.functions import sparse
from pigeonhole.operators.classifier import Trainer
from pigeonhole.operators.configs import DecisionTree, RandomForest
from pigeonhole.operators.training_set import ALL_ROWS
from pigeonhole.operators.trees import cells, growth, histograms, routes, samples
from pigeonhole.operators.trees.cells import HistogramCells
from pigeonhole.operators.trees.specs import build_tree_specs
from tests.support import assert_same_rows, collect_rows, create_vectors_df

N_ROWS = 4000
FOREST = RandomForest(max_depth=3, num_trees=2, num_features=30)


@pytest.fixture(scope="module")
def trainer(spark):
    """Return a trainer on one partition of noisy counts, large enough for upper nodes to use column-wise counting."""
    rng, records = random.Random(5), []
    for _ in range(N_ROWS):
        label = rng.randrange(3)
        features = [label * 3 + rng.randrange(4), *rng.sample(range(30), 12)]
        vector = {feature: 0.7 * int(rng.paretovariate(1)) for feature in features}
        records.append({"label": label, "vector": vector, "fold": rng.randrange(2)})
    return Trainer.prepare(
        create_vectors_df(spark, records).coalesce(1), [FOREST], [0, 1, ALL_ROWS]
    )


def test_vectors_are_stored_once_across_folds_and_trees(monkeypatch, trainer):
    checkpoints = []
    original_checkpoint = growth._checkpoint
    monkeypatch.setattr(
        growth,
        "_checkpoint",
        lambda df, target: checkpoints.append(df.toArrow())
        or original_checkpoint(df, target),
    )
    trainer.fit([RandomForest(max_depth=1, num_trees=2, num_features=30)])
    blocks = [
        block
        for batch in checkpoints[0].to_batches()
        for block in samples.SparseBlock.read(batch)
    ]
    assert sum(block.n_rows for block in blocks) == N_ROWS
    assert (
        sum(len(block.values) for block in blocks)
        == sparse.explode_vectors(trainer.training.rows).count()
    )


@pytest.mark.parametrize(
    "config",
    [DecisionTree(3, 8, "entropy", 30), FOREST],
    ids=lambda config: config.name,
)
def test_trees_are_independent_of_block_size_and_histogram_partitioning(
    monkeypatch, trainer, config
):
    expected = collect_rows(trainer.fit([config]).tables["nodes"])
    monkeypatch.setattr(sparse, "ENTRIES_PER_BATCH", 1000)
    monkeypatch.setattr(samples, "ITEMS_PER_BLOCK", 1000)
    monkeypatch.setattr(histograms, "CELLS_PER_STEP", 200)
    monkeypatch.setattr(histograms, "_COMBINATIONS_PER_LANE", 40)
    assert_same_rows(
        collect_rows(trainer.fit([config]).tables["nodes"]), expected, tolerance=0
    )


def test_rows_are_routed_through_each_split_once(spark, monkeypatch, trainer):
    n_calls = spark.sparkContext.accumulator(0)
    original_apply = routes.RoutingTable.apply
    monkeypatch.setattr(
        routes.RoutingTable,
        "apply",
        lambda *args: n_calls.add(1) or original_apply(*args),
    )
    trainer.only([ALL_ROWS]).fit([DecisionTree(max_depth=4, num_features=30)])
    assert n_calls.value == 4


def test_node_label_capacity_is_bounded_by_parent_label_count(monkeypatch, trainer):
    passes, original_examine = [], growth._examine
    monkeypatch.setattr(
        growth,
        "_examine",
        lambda *args: passes.append(args[1]) or original_examine(*args),
    )
    train_df = trainer.training.rows.selectExpr(
        "* EXCEPT (label)", "double(indices[0]) AS label"
    )
    fitted_nodes = collect_rows(
        Trainer.prepare(train_df, [FOREST]).fit([FOREST]).tables["nodes"]
    )
    n_labels = {
        (node["tree"], node["node_id"]): len(node["classes"]) for node in fitted_nodes
    }
    for node in (node for nodes in passes[1:] for node in nodes.itertuples()):
        assert (
            n_labels[node.tree, node.node_id]
            <= node.most_labels
            <= n_labels[node.tree, node.node_id // 2]
        )


def test_histograms_are_merged_incrementally(monkeypatch):
    merge_sizes = []
    original_merged = HistogramCells.merged
    keys = np.arange(100)[::-1] << 40
    monkeypatch.setattr(histograms, "CELLS_PER_STEP", 100)
    monkeypatch.setattr(
        HistogramCells,
        "merged",
        lambda cells: merge_sizes.append(len(cells)) or original_merged(cells),
    )
    partials = (
        HistogramCells(
            keys, np.full(100, 200), *np.full((100, 2), [1 / i, i]).T
        ).compact()
        for i in range(1, 401)
    )
    total = histograms._merge_cells(partial.expanded() for partial in partials)
    assert total.key.tolist() == sorted(keys) and max(merge_sizes) == 200
    assert set(zip(total.n, total.least, total.most)) == {(80_000, 1 / 400, 400)}


def test_nodes_are_evaluated_only_with_split_rules_of_their_trees(monkeypatch, trainer):
    original_leading_cuts = growth.leading_cuts
    n_skipped = []

    def spy_leading_cuts(blocks, slots, nodes, rules, resolution):
        splits_df = original_leading_cuts(blocks, slots, nodes, rules, resolution)
        allowed_pairs = set(zip(nodes["slot"], nodes["rule"]))
        assert {
            (split.slot, split.rule) for split in splits_df.collect()
        } <= allowed_pairs
        n_skipped.append(len(slots["slot"]) * len(rules) - len(allowed_pairs))
        return splits_df

    monkeypatch.setattr(growth, "leading_cuts", spy_leading_cuts)
    trainer.fit(
        [DecisionTree(3, 16, num_features=1), DecisionTree(3, 64, num_features=30)]
    )
    assert n_skipped[0] == 0 < n_skipped[-1]


def test_vote_aggregation_is_vectorized_for_rows_with_equal_tree_counts(monkeypatch):
    calls = []
    original_einsum = np.einsum
    rng = np.random.default_rng(3)
    monkeypatch.setattr(
        np, "einsum", lambda *args: calls.append(args) or original_einsum(*args)
    )
    leaf_probs = rng.random((40, 11)) * (rng.random((40, 11)) < 0.2)
    leaf_ids = rng.integers(40, size=(200, 5))
    (votes,) = sparse.SparseMatrix.alike(
        *np.nonzero(leaf_probs), 11, [leaf_probs[leaf_probs > 0]]
    )
    leaves = sparse.SparseRows(
        200, np.arange(200).repeat(5), leaf_ids.ravel(), np.full(1000, 0.2)
    )
    ((_, scores),), expected = votes.products(leaves), leaf_probs[leaf_ids].mean(axis=1)
    assert (
        scores == pytest.approx(np.where(expected > 0, expected, -np.inf))
        and len(calls) == 1
    )


def test_cross_validated_forest_samples_use_under_half_a_byte_per_row_per_tree(trainer):
    tree_specs = build_tree_specs([RandomForest()], [*range(10), ALL_ROWS])
    assert (
        samples.build_row_blocks(trainer.training.rows, [], tree_specs).toArrow().nbytes
        < N_ROWS * len(tree_specs) / 2
    )


def test_bitset_and_list_row_storage_produce_identical_trees(monkeypatch, trainer):
    config_groups = [
        [FOREST],
        [DecisionTree(3, 4, num_features=5), DecisionTree(3, 64, num_features=30)],
    ]
    expected_nodes = [
        collect_rows(trainer.fit(configs).tables["nodes"]) for configs in config_groups
    ]
    monkeypatch.setattr(samples, "_CROWD_ROWS", N_ROWS + 1)
    for configs, nodes in zip(config_groups, expected_nodes):
        assert_same_rows(
            nodes, collect_rows(trainer.fit(configs).tables["nodes"]), tolerance=0
        )


def test_additional_folds_read_only_differing_rows(spark, monkeypatch, trainer):
    config = DecisionTree(max_depth=1, num_features=30)
    train_df = trainer.training.rows
    cv_trainer = Trainer.prepare(
        train_df.withColumn("fold", train_df.row_id % 10), [config], range(10)
    )
    n_read = spark.sparkContext.accumulator(0)
    for module in (cells, samples):
        monkeypatch.setattr(
            module,
            "spans",
            lambda *args: n_read.add(int(args[1].sum())) or sparse.spans(*args),
        )
    cv_trainer.fit([config])
    assert 0 < n_read.value < 3 * sparse.explode_vectors(train_df).count()
