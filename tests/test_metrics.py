"""Test classification metrics and significance tests on inputs small enough to verify by hand."""

import random

import numpy as np
import pytest

from pigeonhole.operators import metrics, significance
from pigeonhole.plans import reports
from tests import brute_force
from tests.support import assert_rows, create_df, collect_rows


def predictions(spark, pairs):
    return create_df(
        spark,
        [(1, *pair) for pair in pairs],
        "run_id int, label double, prediction double",
    )


def fold_scores(spark, **samples):
    rows = [
        (name, fold, *[score] * 3)
        for name, sample in samples.items()
        for fold, score in enumerate(sample)
    ]
    return create_df(
        spark,
        rows,
        "classifier string, fold int, accuracy double, f1_macro double, f1_weighted double",
    )


def collect_accuracy_results(results_df, *columns):
    return sorted(results_df.where("metric = 'accuracy'").select(*columns).collect())


def test_zero_support_label_lowers_macro_f1_but_is_omitted_from_class_report(spark):
    counts = metrics.label_tallies(
        predictions(spark, [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0)])
    )
    report = sorted(metrics.class_scores(counts).collect())
    assert np.allclose(
        report, [(0, 2 / 3, 2 / 3, 2 / 3, 3), (1, 0.5, 0.5, 0.5, 2), (2, 0, 0, 0, 1)]
    )
    assert np.allclose(metrics.overall_scores(counts).first(), (6, 0.5, 7 / 24, 0.5))


def test_anova_and_tukey_on_three_classifiers(spark):
    scores = fold_scores(
        spark, NB=[0.80, 0.82, 0.84], DT=[0.70, 0.72, 0.74], RF=[0.76, 0.78, 0.80]
    )
    anova = collect_accuracy_results(
        significance.anova(scores, []), "df1", "df2", "f", "p_value", "eta2"
    )
    assert np.allclose(anova, [(2, 6, 19.0, 0.002536, 0.863636)], atol=1e-6)
    pairs = collect_accuracy_results(
        significance.tukey(scores, []), "diff", "t", "p_value", "hedges"
    )
    expected = [
        (-0.1, -6.123724, 0.002101, -4.0),
        (-0.06, -3.674235, 0.024229, -2.4),
        (0.04, 2.449490, 0.108867, 1.6),
    ]
    assert np.allclose(pairs, expected, atol=1e-6)


def test_anova_and_tukey_agree_for_two_classifiers(spark):
    scores = fold_scores(spark, NB=[0.8, 0.7, 0.9, 0.85], DT=[0.7, 0.75])
    [(f, anova_p)] = collect_accuracy_results(
        significance.anova(scores, []), "f", "p_value"
    )
    [(t, tukey_p)] = collect_accuracy_results(
        significance.tukey(scores, []), "t", "p_value"
    )
    assert (f, anova_p) == pytest.approx((t * t, tukey_p))


def test_bootstrap_matches_row_resampling_and_is_order_independent(spark):
    rng = random.Random(3)
    labels = rng.choices(range(5), weights=[30, 10, 5, 2, 1], k=120)
    pairs = [
        (label, label if rng.random() < 0.7 else rng.randrange(6)) for label in labels
    ]
    rows = [{"label": label, "prediction": prediction} for label, prediction in pairs]
    bootstrap_scores = [
        brute_force.scores(rng.choices(rows, k=len(rows)))["f1_macro"]
        for _ in range(5000)
    ]
    low, high = np.quantile(bootstrap_scores, [0.025, 0.975])

    actual = significance.bootstrap_macro_f1(
        predictions(spark, pairs), ["run_id"]
    ).first()
    assert (actual.low, actual.high) == pytest.approx(
        (low, high), abs=(high - low) / 10
    )
    reordered = significance.bootstrap_macro_f1(
        predictions(spark, pairs[::-1]).repartition(3), ["run_id"]
    ).first()
    assert reordered == actual


def test_bootstrap_job_preserves_point_estimates(spark, data_dir):
    actual_df = reports.macro_f1_bootstrap(spark, data_dir)
    assert_rows(
        actual_df.drop("low", "high"),
        collect_rows(reports.classifier_summary(spark, data_dir)),
    )
    for row in collect_rows(actual_df):
        assert 0 <= row["low"] <= row["high"] <= 1
        assert row["f1_macro"] < 1 or row["low"] == 1
