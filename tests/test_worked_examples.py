"""Operator tests with hand-calculated expected results."""

import math

import pytest

from pigeonhole.operators import metrics, scaling, significance, trials
from pigeonhole.operators.configs import Grid, NaiveBayes
from pigeonhole.operators.folds import Folds
from pigeonhole.sources.tables import SCHEMAS
from tests.odd_tables import at
from tests.support import create_df, create_vectors_df

PREDICTIONS_SCHEMA = "classifier string, doc_id bigint, label double, prediction double, scored_at timestamp"


def test_min_max_scaling_uses_training_range(spark):
    train_vectors = [{1: 2, 2: 4, 3: 7}, {1: 6, 3: 7}]
    df = create_vectors_df(
        spark,
        [{"label": 0, "vector": vector} for vector in [*train_vectors, {2: 6, 9: 1}]],
    )
    scaled_df = scaling.min_max_scale_entries(
        df, scaling.compute_feature_ranges(df.where("row_id < 2")), "row_id"
    )
    # In the training set, feature 1 spans 2 to 6, feature 2 spans 0 to 4, feature 3 is constant and feature 9 is absent.
    expected = [
        (0, 2, 1),
        (0, 3, 0.5),
        (1, 1, 1),
        (1, 3, 0.5),
        (2, 1, -0.5),
        (2, 2, 1.5),
        (2, 3, 0.5),
    ]
    assert sorted(scaled_df.collect()) == expected


def test_paired_t_test_uses_only_shared_folds(spark):
    samples = {"A": [0.6, 0.8, 1.0, 0.1], "B": [0.5, 0.6, 0.7]}
    rows = [
        (name, fold, *[score] * 3)
        for name, sample in samples.items()
        for fold, score in enumerate(sample)
    ]
    scores_df = create_df(
        spark,
        rows,
        "classifier string, fold int, accuracy double, f1_macro double, f1_weighted double",
    )
    result = (
        significance.paired_t_tests(scores_df, []).where("metric = 'accuracy'").first()
    )
    # Differences of 0.1, 0.2 and 0.3 give t^2 = 12, and with two degrees of freedom p = 1 - t / sqrt(2 + t^2).
    expected = 3, 0.2, math.sqrt(12), 1 - math.sqrt(12 / 14)
    assert (
        result.n_folds,
        result.mean_diff,
        result.t,
        result.p_value,
    ) == pytest.approx(expected)


def test_pairwise_agreement_and_exact_mcnemar(spark):
    prediction_pairs = [(0, 0)] * 2 + [(0, 1)] * 5 + [(1, 0), (1, 1), (1, 2)]
    rows = [
        (name, i, 0.0, float(pred), at(1))
        for i, pair in enumerate(prediction_pairs)
        for name, pred in zip("AB", pair)
    ]
    stale_row = ("A", 0, 0.0, 9.0, at(0))
    unmatched_row = ("A", 99, 0.0, 0.0, at(1))
    agreement_df = metrics.pairwise_agreement(
        create_df(spark, [*rows, stale_row, unmatched_row], PREDICTIONS_SCHEMA), []
    )
    assert agreement_df.collect() == [("A", "B", 2, 5, 1, 2, 3)]
    # Of the 64 possible outcomes for six discordant pairs, 14 are at least as extreme as a 5:1 split.
    assert significance.mcnemar(agreement_df, []).first().p_value == pytest.approx(
        14 / 64
    )


def test_multilabel_article_has_at_most_one_correct_prediction(spark):
    cases = [(1, 0, 1), (1, 1, 1), (1, 2, 1), (2, 0, 0), (3, 0, 5)]
    rows = [
        ("A", doc_id, float(label), float(prediction), at(0))
        for doc_id, label, prediction in cases
    ]
    assert metrics.multilabel_scores(
        create_df(spark, rows, PREDICTIONS_SCHEMA), []
    ).collect() == [(5, 3, 0.4, 0.8, 0.6)]


@pytest.fixture(scope="module")
def log(spark):
    """Return a trial log where search 1 maximizes and search 2 minimizes the same scores.

    Configuration 2 is incomplete: it has no score for fold 1.
    """
    attempts = [
        (0, 0, 0.125),
        (0, 0, 0.5),
        (0, 1, 1.0),
        (1, 0, 0.5),
        (1, 1, 0.75),
        (2, 0, 1.0),
        (2, 1, None),
    ]
    rows = [
        (
            10 * search_id + i,
            search_id,
            "NB",
            config,
            None,
            [1.0, 0.5, 0.5][config],
            *[None] * 4,
            fold,
            metric,
            score,
            at(i),
        )
        for search_id, metric in [(1, "accuracy"), (2, "log_loss")]
        for i, (config, fold, score) in enumerate(attempts)
    ]
    return create_df(spark, rows * 2, SCHEMAS["tuning_trials"])


def test_selects_best_complete_config_using_latest_attempts(log):
    expected = [
        (1, "NB", "accuracy", 0, 0.75, 2, 2),
        (2, "NB", "log_loss", 1, 0.625, 2, 2),
    ]
    assert sorted(trials.select_best_configs(log).collect()) == expected


def test_summarizes_scores_by_setting(log):
    summary_rows = (
        trials.summarize_scores_by_setting(log)
        .where("metric_name = 'accuracy'")
        .collect()
    )
    assert sorted(row[3:] for row in summary_rows) == [
        ("0.5", 3, 1, 0.75, 0.5, 1.0),
        ("1", 2, 1, 0.75, 0.5, 1.0),
    ]


def test_failed_and_missing_trials_are_pending(log):
    grids = {"NB": Grid(NaiveBayes(), {"smoothing": [1.0, 0.5, 0.5, 2.0]}, Folds(2))}
    pending_rows = (
        trials.find_pending_trials(log, grids).where("search_id = 1").collect()
    )
    assert sorted(row[2:] for row in pending_rows) == [(2, 1, 1), (3, 0, 0), (3, 1, 0)]
