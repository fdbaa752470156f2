"""Tests for tuning by a chosen metric and for the minimum accuracy of tree models on generated articles."""

from itertools import product
from statistics import fmean

import pytest

from pigeonhole.operators.classifier import Classifier
from pigeonhole.operators.configs import DecisionTree, Grid
from pigeonhole.operators.folds import Folds
from pigeonhole.operators.tuning import GridSearchResult
from pigeonhole.plans import classification, models
from tests import brute_force
from tests.support import assert_rows, collect_rows, create_vectors_df


def test_selects_best_config_per_metric(spark):
    # Splitting on the feature identifies the minority label in fold 1 but lowers overall accuracy.
    counts = {
        (0, 0, 0): 20,
        (0, 0, 1): 1,
        (0, 1, 1): 2,
        (1, 0, 0): 20,
        (1, 0, 1): 3,
        (1, 1, 1): 2,
    }
    rows = [
        dict(fold=fold, label=label, vector={5: x})
        for (fold, label, x), n in counts.items()
        for _ in range(n)
    ]
    grid = Grid(DecisionTree(num_features=6), {"max_depth": [0, 1]}, Folds(2))
    df = create_vectors_df(spark, rows)
    metric_names = ["accuracy", "f1_macro", "log_loss"]
    search = GridSearchResult.run(df, grid, metrics=metric_names)
    assert [search.by(name).best_config.max_depth for name in metric_names] == [0, 1, 1]
    losses = dict(search.scores.select("config_no", "mean_log_loss").collect())
    assert losses[1] < losses[0]
    with pytest.raises(ValueError, match="choose among accuracy"):
        GridSearchResult.run(df, grid, metrics=["auc"])


def test_tune_by_metric(spark, data_dir, tmp_path):
    def fit_and_score(train_rows, test_rows, smoothing, num_features):
        model = brute_force.NaiveBayes(
            train_rows, smoothing, brute_force.select(train_rows, num_features)
        )
        return {
            **brute_force.scores(model.predict(test_rows)),
            "log_loss": model.log_loss(test_rows),
        }

    vectors = brute_force.read_valid_vectors(data_dir)
    grid = list(product((1.0, 0.5, 1.5), (50, 4025, 8000)))
    cv_rows = [
        row
        for row in brute_force.split(vectors, "training")
        if row["fold"] in range(10)
    ]
    cv_scores = [
        [
            fit_and_score(train, val, *config)
            for _, train, val in brute_force.iter_fold_splits(cv_rows)
        ]
        for config in grid
    ]
    expected = []
    for name, best_fn in (
        {"accuracy": max, "f1_macro": max, "f1_weighted": max, "log_loss": min}.items()
        if cv_rows
        else []
    ):
        means = [
            fmean(scores[name] for scores in fold_scores) for fold_scores in cv_scores
        ]
        best_idx = next(
            i for i, mean in enumerate(means) if abs(mean - best_fn(means)) <= 1e-9
        )
        holdout_score = fit_and_score(
            cv_rows, brute_force.split(vectors, "test"), *grid[best_idx]
        )[name]
        for i, (smoothing, num_features) in enumerate(grid):
            row = dict(
                metric_name=name,
                config_no=i,
                smoothing=smoothing,
                num_features=num_features,
                mean_metric=means[i],
            )
            expected.append(
                {
                    **row,
                    "is_best": i == best_idx,
                    "holdout_metric": holdout_score if i == best_idx else None,
                }
            )
    assert_rows(models.tune_by_metric(spark, data_dir, str(tmp_path)), expected)
    assert (
        Classifier.load(spark, f"{tmp_path}/models/NB_by_log_loss").notes["metric"]
        == "log_loss"
    )


@pytest.mark.parametrize(
    ("job", "floor"),
    [
        (classification.decision_tree_holdout, 0.25),
        (classification.cross_validate_decision_tree, 0.25),
        (classification.random_forest_holdout, 0.3),
        (classification.cross_validate_random_forest, 0.3),
    ],
)
def test_presets_exceed_minimum_accuracy(spark, generated_dir, job, floor):
    assert (
        fmean(
            row["label"] == row["prediction"]
            for row in collect_rows(job(spark, f"{generated_dir}/sf0.01"))
        )
        > floor
    )


@pytest.mark.parametrize(
    ("job", "floor"),
    [
        (classification.tune_decision_tree, 0.25),
        (classification.tune_random_forest, 0.3),
    ],
)
def test_tuned_trees_exceed_minimum_accuracy_with_similar_cv_and_holdout_scores(
    spark, generated_dir, job, floor
):
    (best,) = job(spark, f"{generated_dir}/sf0.01").where("is_best").collect()
    assert min(best.mean_accuracy, best.holdout_accuracy) > floor
    assert abs(best.mean_accuracy - best.holdout_accuracy) < 0.2
