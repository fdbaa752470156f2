"""Tests that trees and forests match a reference implementation and are consistent across execution settings."""

import json
import os
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import Broadcast, TaskContext

from pigeonhole.operators.classifier import Classifier, Trainer
from pigeonhole.operators.configs import IMPURITIES, DecisionTree, Grid, RandomForest
from pigeonhole.operators.trees import forest, growth, routes, splits
from pigeonhole.operators.trees.specs import draw_feature_permutations, build_tree_specs
from pigeonhole.plans import models
from pigeonhole.plans.inputs import read_labelled_vectors
from tests import brute_force
from tests.support import assert_rows, assert_same_rows, collect_rows, create_vectors_df


@pytest.fixture(scope="module")
def rows():
    """Generate rows with 40 noisy count features and one continuous feature with all-distinct values."""
    rng, records = random.Random(11), []
    for _ in range(300):
        label = rng.choice([0.0, 1.0, 1.0, 4.0, 1e15])
        informative = [int(label % 7) * 5 + rng.randrange(8) for _ in range(3)]
        vector = {
            feature: 0.7 * int(rng.paretovariate(1))
            for feature in [*informative, *rng.sample(range(40), 3)]
        }
        vector |= {77: rng.random() + (label == 1) / 2} if rng.random() < 0.9 else {}
        records.append({"label": label, "vector": vector, "fold": rng.randrange(2)})
    return records


def predictions(scored_rows, config_no=0):
    return {
        row["row_id"]: row["prediction"]
        for row in scored_rows
        if row["config_no"] == config_no
    }


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_tree_matches_reference_when_feature_is_partitioned_across_tasks(
    spark, monkeypatch, rows, impurity
):
    monkeypatch.setattr(splits, "WEIGHTS_PER_BAND", 8)
    model = Classifier.fit(
        create_vectors_df(spark, rows), DecisionTree(5, None, impurity, num_features=41)
    )
    expected = brute_force.tree(rows, brute_force.select(rows, 41), 5, impurity)
    assert any(node["feature"] == 77 for node in expected)
    assert_rows(model.tables["nodes"].select(*expected[0]), expected)


def test_tree_separates_extreme_weights_at_max_feature_index(spark):
    weights = [
        5e-324,
        1.0,
        np.nextafter(1, 2),
        np.nextafter(np.nextafter(1, 2), 2),
        1.6e308,
        1.7e308,
    ]
    df = create_vectors_df(
        spark, [{"label": i, "vector": {262143: w}} for i, w in enumerate(weights)]
    ).coalesce(1)
    model = Classifier.fit(df, DecisionTree(max_bins=None, num_features=1))
    assert [row.prediction for row in model.predict(df).collect()] == list(range(6))
    assert all(
        (node.feature is None) == (node.threshold is None)
        for node in model.tables["nodes"].collect()
    )


def test_two_bins_split_on_feature_presence_only(spark, rows):
    model = Classifier.fit(
        create_vectors_df(spark, rows),
        DecisionTree(max_depth=4, max_bins=2, num_features=100),
    )
    expected = brute_force.tree(
        [{**row, "vector": dict.fromkeys(row["vector"], 1)} for row in rows],
        range(100),
        4,
    )
    assert_rows(
        model.tables["nodes"].select("node_id", "n_rows", "prediction", "feature"),
        expected,
    )


@pytest.mark.parametrize(
    "grid",
    [
        Grid(
            DecisionTree(),
            {"max_depth": [2, 4], "max_bins": [3, 64], "num_features": [6, 41]},
        ),
        Grid(
            RandomForest(num_features=41),
            {"max_depth": [2, 4], "num_trees": [2, 4], "impurity": IMPURITIES},
        ),
    ],
    ids=["tree", "forest"],
)
def test_joint_training_of_configs_and_folds_matches_separate_training(
    spark, rows, grid
):
    df = create_vectors_df(spark, rows)
    joint_model = Trainer.prepare(df, grid.configs, [0, 1]).fit(grid.configs)
    scored_rows = collect_rows(joint_model.predict_out_of_fold(df.where("fold = 1")))
    fold_trainer = Trainer.prepare(df.where("fold != 1").repartition(3), grid.configs)
    for config_no in (0, 3, 5, 6):
        expected = collect_rows(
            fold_trainer.fit([grid.configs[config_no]]).predict(df.where("fold = 1"))
        )
        assert predictions(scored_rows, config_no) == predictions(expected)


def test_forest_depends_on_seed_but_not_partitioning(spark, rows):
    df = create_vectors_df(spark, rows)
    config = RandomForest(max_depth=3, num_trees=3, num_features=41)
    nodes = collect_rows(Classifier.fit(df, config).tables["nodes"])
    repartitioned_trainer = Trainer.prepare(df.repartition(7, "label"), [config])
    assert_same_rows(
        collect_rows(repartitioned_trainer.fit([config]).tables["nodes"]),
        nodes,
        tolerance=0,
    )
    reseeded_nodes = collect_rows(
        repartitioned_trainer.fit([replace(config, seed=1)]).tables["nodes"]
    )
    assert Counter(node["feature"] for node in reseeded_nodes) != Counter(
        node["feature"] for node in nodes
    )


def test_task_retries_produce_identical_trees(spark, monkeypatch, rows):
    original_apply = routes.RoutingTable.apply

    def crash_on_first_attempt(*args):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return original_apply(*args)

    config = RandomForest(max_depth=2, num_trees=3, num_features=41)
    trainer = Trainer.prepare(create_vectors_df(spark, rows), [config])
    expected = collect_rows(trainer.fit([config]).tables["nodes"])
    monkeypatch.setattr(routes.RoutingTable, "apply", crash_on_first_attempt)
    assert_same_rows(
        collect_rows(trainer.fit([config]).tables["nodes"]), expected, tolerance=0
    )


def test_batched_forest_matches_unbatched_and_destroys_broadcasts(
    spark, monkeypatch, rows
):
    df = create_vectors_df(spark, rows)
    config = RandomForest(max_depth=3, num_trees=3, num_features=41)
    trainer = Trainer.prepare(df, [config])
    baseline = trainer.fit([config])
    expected = collect_rows(baseline.predict(df))

    pass_sizes = []
    destroy_calls = []
    original_examine = growth._examine
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(growth, "ITEMS_PER_PASS", 30)
    monkeypatch.setattr(growth, "PASSES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(
        growth,
        "_examine",
        lambda *args: pass_sizes.append(len(args[1])) or original_examine(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast)),
    )
    batched_model = trainer.fit([config])
    assert (
        len(pass_sizes) == len(destroy_calls) > config.max_depth + 1
        and max(pass_sizes) <= 15
    )
    assert_same_rows(
        collect_rows(batched_model.tables["nodes"]),
        collect_rows(baseline.tables["nodes"]),
        tolerance=0,
    )
    monkeypatch.setattr(forest, "SPLITS_PER_BROADCAST", 5)
    assert_same_rows(collect_rows(batched_model.predict(df)), expected)


def test_forest_uses_full_size_bootstrap_samples_and_sqrt_features_per_node():
    first_tree, second_tree = build_tree_specs(
        [RandomForest(num_trees=2, num_features=8000)], [0]
    )
    counts, other_counts = (
        tree.times_drawn(np.arange(-50_000, 50_000))
        for tree in (first_tree, second_tree)
    )
    assert (
        counts.mean(),
        counts.var(),
        np.corrcoef(counts, other_counts)[0, 1],
    ) == pytest.approx((1, 1, 0), abs=0.02)
    assert first_tree.rule.features_per_node == 90
    permutations = draw_feature_permutations(
        pd.DataFrame(
            {"node_id": range(1024, 2048), "salt": first_tree.salt, "n_features": 8000}
        )
    )
    feature_mask = (
        np.outer(permutations["stride"], range(8000)) + permutations["start"][:, None]
    ) % 8000 < 90
    assert (
        set(feature_mask.sum(axis=1)) == {90}
        and len(np.unique(feature_mask, axis=0)) > 1000
    )
    # The first 100 features, which may be the only non-constant ones, must not be oversampled.
    assert feature_mask[:, :100].mean() == pytest.approx(90 / 8000, rel=0.15)


def test_class_probabilities_equal_mean_of_leaf_label_distributions(
    spark, data_dir, tmp_path
):
    actual_df = models.tree_class_probabilities(spark, data_dir, str(tmp_path))
    vectors = brute_force.read_valid_vectors(data_dir)
    expected = []
    for name in ("DT", "RF"):
        saved_nodes = collect_rows(
            Classifier.load(spark, f"{tmp_path}/models/{name}").tables["nodes"]
        )
        nodes, roots = {(n["tree"], n["node_id"]): n for n in saved_nodes}, [
            n for n in saved_nodes if n["node_id"] == 1
        ]
        for row in brute_force.split(vectors, "test"):
            probs = Counter()
            for node in roots:
                while node["feature"] is not None:
                    goes_right = (
                        row["vector"].get(node["feature"], 0) > node["threshold"]
                    )
                    node = nodes[node["tree"], 2 * node["node_id"] + goes_right]
                probs.update(
                    {
                        entry["label"]: entry["n"] / node["n_rows"] / len(roots)
                        for entry in node["classes"]
                    }
                )
            top_labels = [
                label
                for label in sorted(probs)
                if probs[label] >= max(probs.values()) - 1e-9
            ]
            key = {"classifier": name, "row_id": row["row_id"]}
            expected += [
                {**key, "candidate": c, "probability": p, "prediction": top_labels[0]}
                for c, p in probs.items()
            ]
    assert_rows(actual_df, expected)


def test_exported_forest_predictions_match_saved_model(spark, data_dir, tmp_path):
    trees = defaultdict(dict)
    for node in collect_rows(models.forest_export(spark, data_dir, str(tmp_path))):
        trees[node["tree_no"]][node["node_id"]] = node

    def predict(vector):
        votes = Counter()
        for nodes in trees.values():
            node = nodes[1]
            while not node["is_leaf"]:
                node = nodes[
                    node[
                        (
                            "left_id"
                            if vector.get(node["feature"], 0) <= node["threshold"]
                            else "right_id"
                        )
                    ]
                ]
            votes.update(json.loads(node["label_shares"]))
        return min(
            (
                float(label)
                for label in votes
                if votes[label] >= max(votes.values()) - 1e-9
            ),
            default=None,
        )

    predictions_df = Classifier.load(spark, f"{tmp_path}/models/RF").predict(
        read_labelled_vectors(spark, data_dir)
    )
    expected = {
        row["row_id"]: predict(row["vector"])
        for row in brute_force.read_valid_vectors(data_dir)
    }
    assert predictions(collect_rows(predictions_df)) == expected
    assert len(trees) == (15 if set(expected.values()) - {None} else 0)
    for nodes in trees.values():
        for node in nodes.values():
            assert node["depth"] == node["node_id"].bit_length() - 1 <= 15
            assert node["is_leaf"] or node["n_rows"] == sum(
                nodes[node[c]]["n_rows"] for c in ("left_id", "right_id")
            )


def test_feature_importances_match_gini_decrease_from_node_label_counts(
    spark, data_dir, tmp_path
):
    actual_df = models.forest_feature_importance(spark, data_dir, str(tmp_path))
    nodes = collect_rows(
        Classifier.load(spark, f"{tmp_path}/models/RF").tables["nodes"]
    )
    weighted_gini = {
        (node["tree"], node["node_id"]): node["n_rows"]
        - sum(c["n"] ** 2 for c in node["classes"]) / node["n_rows"]
        for node in nodes
    }
    gains = defaultdict(Counter)
    importances = Counter()
    for tree, node_id, feature in [
        (n["tree"], n["node_id"], n["feature"])
        for n in nodes
        if n["feature"] is not None
    ]:
        gains[tree][feature] += (
            weighted_gini[tree, node_id]
            - weighted_gini[tree, 2 * node_id]
            - weighted_gini[tree, 2 * node_id + 1]
        )
    for tree_gains in gains.values():
        importances.update(
            {
                feature: gain / tree_gains.total() / len(gains)
                for feature, gain in tree_gains.items()
            }
        )
    ranking = brute_force.select(
        brute_force.split(brute_force.read_valid_vectors(data_dir), "training"), 8000
    )
    expected = [
        {"feature": f, "chi2_rank": ranking.index(f) + 1, "importance": importances[f]}
        for f in importances
    ]
    assert_rows(actual_df, expected)


def test_top_chi_square_features_account_for_most_forest_importance(
    spark, generated_dir
):
    importances = collect_rows(
        models.forest_feature_importance(spark, f"{generated_dir}/sf0.1")
    )
    assert sum(row["importance"] for row in importances) == pytest.approx(1)
    assert (
        sum(row["importance"] for row in importances if row["chi2_rank"] <= 800) > 0.5
    )


@pytest.mark.parametrize(
    "settings",
    [{"max_depth": 31}, {"max_bins": 1}, {"impurity": "variance"}, {"num_trees": 0}],
)
def test_invalid_hyperparameters_are_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        RandomForest(**settings)
