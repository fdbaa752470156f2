"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from pigeonhole.operators.classifier import Classifier
from pigeonhole.operators.configs import NaiveBayes
from pigeonhole.operators.featurizer import Featurizer, count_terms
from pigeonhole.plans import corpus, reports, searches, vocabulary
from pigeonhole.plans.inputs import read_labelled_articles


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_manifest_prunes_content_column_and_has_no_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(corpus.corpus_manifest(spark, odd_dir))
    assert "content" not in plan and count_shuffles(plan) == 0


def test_small_upsert_uses_broadcast_join(spark, odd_dir, plan_of):
    plan = plan_of(corpus.corpus_upsert(spark, odd_dir))
    assert "BroadcastHashJoin LeftOuter" in plan and "SortMergeJoin" not in plan


def test_featurization_and_prediction_have_no_shuffle(
    spark, odd_dir, tmp_path, plan_of
):
    term_counts = count_terms(read_labelled_articles(spark, odd_dir))
    vectors = Featurizer.fit(term_counts, str(tmp_path)).transform(term_counts)
    assert not re.search("Python|Arrow|Pandas", plan_of(vectors))
    plan = plan_of(
        Classifier.fit(vectors, NaiveBayes(num_features=20)).predict(vectors)
    )
    assert count_shuffles(plan) == 0 and plan.count("split(lower(") == 1


def test_top_terms_applies_window_group_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        vocabulary.category_top_terms(spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        (reports.class_report, 1),
        (reports.fold_metrics, 2),
        (reports.confusion_matrix, 2),
        (reports.anova_oneway, 4),
        (reports.tukey_hsd, 4),
        (reports.classifier_agreement, 4),
        (searches.best_config_per_search, 3),
    ],
)
def test_reports_use_single_scan_partial_aggregation_and_no_joins(
    spark, odd_dir, plan_of, job, most_shuffles
):
    plan = plan_of(job(spark, odd_dir))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.count("Scan") == 1
        and "Join" not in plan
        and count_shuffles(plan) <= most_shuffles
    )
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
