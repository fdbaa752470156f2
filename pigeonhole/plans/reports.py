"""Jobs that evaluate, compare and export predictions from previous runs.

Label indices differ between runs, so results are never aggregated across runs. Metrics ignore rows whose label
or prediction is null or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pigeonhole.execution import run_concurrently, skew_aware_join, repartition_if_small
from pigeonhole.operators import metrics, significance
from pigeonhole.plans.outputs import write_with_quarantine
from pigeonhole.sources.prediction_csv import write_predictions
from pigeonhole.sources.result_files import (
    get_valid_predictions,
    parse_lines,
    get_rejected_lines,
)
from pigeonhole.sources.storage import resolve_output_folder, write_table
from pigeonhole.sources.tables import read_table

RUN_KEYS = ["run_id"]
CLASSIFIER_KEYS = ["run_id", "classifier"]
FOLD_KEYS = ["run_id", "classifier", "fold"]


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hold-out precision, recall, F1 and support per class, for every run and classifier.

    Labels that appear only as predictions are omitted. Labels that are never predicted have precision 0.
    """
    predictions = read_table(spark, data_dir, "holdout_predictions")
    return metrics.class_scores(
        metrics.label_tallies(predictions, CLASSIFIER_KEYS, named=True)
    )


def classifier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out accuracy, macro F1 and weighted F1 for every run and classifier.

    Macro F1 averages over the union of true and predicted labels; weighted F1 weights them by support.
    """
    return metrics.summarize_predictions(
        read_table(spark, data_dir, "holdout_predictions"), CLASSIFIER_KEYS
    )


def macro_f1_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seeded 95% bootstrap confidence interval for hold-out macro F1, per run and classifier.

    Rare classes increase the variance of macro F1; the ``low`` and ``high`` bounds quantify that uncertainty.
    """
    return significance.bootstrap_macro_f1(
        read_table(spark, data_dir, "holdout_predictions"), CLASSIFIER_KEYS
    )


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1 for every run, classifier and fold."""
    return metrics.summarize_predictions(
        read_table(spark, data_dir, "fold_predictions"), FOLD_KEYS
    )


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA per run and metric to test whether the classifiers' mean fold scores differ.

    Fold scores are treated as independent samples. ``f`` and ``p_value`` are null if there is only one classifier
    or no within-classifier variance. ``eta2`` is the proportion of variance explained by the classifier.
    """
    return significance.anova(fold_metrics(spark, data_dir), RUN_KEYS)


def tukey_hsd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fold scores of each classifier pair in a run using Tukey's HSD test, with effect sizes.

    Returns one row per metric and pair ``a`` < ``b``. The p-values are adjusted for multiple comparisons within a run.
    """
    return significance.tukey(fold_metrics(spark, data_dir), RUN_KEYS)


def paired_fold_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier pair in a run using a paired t-test, which gains power from their shared folds.

    Returns one row per metric and pair ``a`` < ``b``. The p-values are not adjusted for multiple comparisons.
    """
    return significance.paired_t_tests(fold_metrics(spark, data_dir), RUN_KEYS)


def class_f1_across_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variation in per-class F1 across folds to identify classes with unstable performance."""
    return metrics.f1_across_folds(
        read_table(spark, data_dir, "fold_predictions"), CLASSIFIER_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for every run and classifier, aggregated over all folds.

    ``share`` is the cell count normalized by true label. ``error_rank`` ranks misclassifications by descending count.
    """
    return metrics.ranked_confusions(
        read_table(spark, data_dir, "fold_predictions"), CLASSIFIER_KEYS
    )


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each classifier pair in a run, count the articles that both, one or neither classified correctly.

    Classifiers that fail on different articles are good ensemble candidates. ``n_same`` counts identical predictions.
    """
    return metrics.pairwise_agreement(
        read_table(spark, data_dir, "fold_predictions"), RUN_KEYS
    )


def mcnemar_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply McNemar's test to each classifier pair in a run, using the articles where exactly one is correct."""
    return significance.mcnemar(classifier_agreement(spark, data_dir), RUN_KEYS)


def multilabel_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy lost by predicting a single label for multi-label articles.

    ``any_label_accuracy`` counts any of the article's labels as correct. ``best_possible`` is the upper bound on
    accuracy with one prediction per article.
    """
    return metrics.multilabel_scores(
        read_table(spark, data_dir, "fold_predictions"), CLASSIFIER_KEYS
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's label-to-category mapping from its predictions and flag entries that are not one-to-one."""
    holdout_predictions, fold_predictions = (
        read_table(spark, data_dir, name)
        for name in ("holdout_predictions", "fold_predictions")
    )
    return metrics.label_names(
        holdout_predictions.unionByName(fold_predictions.drop("fold")), RUN_KEYS
    )


def predictions_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all predictions as CSV partitioned by classifier and fold, and return the exported rows.

    The round trip is lossless: null, NaN, empty and multi-line values are all preserved. Writes
    ``holdout/classifier=...`` and ``folds/classifier=.../fold=...``.
    """
    folder = resolve_output_folder(spark, out_dir, "predictions_csv_export")

    def export_table(
        table_name: str, output_name: str, partition_by: list[str]
    ) -> DataFrame:
        return write_predictions(
            read_table(spark, data_dir, table_name).drop("scored_at"),
            f"{folder}/{output_name}",
            partition_by,
        )

    fold_predictions, holdout_predictions = run_concurrently(
        lambda: export_table("fold_predictions", "folds", ["classifier", "fold"]),
        lambda: export_table("holdout_predictions", "holdout", ["classifier"]),
        spark=spark,
    )
    return fold_predictions.unionByName(holdout_predictions, allowMissingColumns=True)


def result_files_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the prediction files of all runs into one typed table, quarantining malformed files and lines.

    Run, classifier and fold are parsed from the path. Identical lines represent different articles and are not
    deduplicated. Writes ``predictions`` and ``quarantine``.
    """
    lines = parse_lines(
        repartition_if_small(read_table(spark, data_dir, "result_files"))
    )
    folder = resolve_output_folder(spark, out_dir, "result_files_import")
    return write_with_quarantine(
        get_valid_predictions(lines), get_rejected_lines(lines), folder, "predictions"
    )


def report_holdout_files(files: DataFrame, folder: str) -> DataFrame:
    """Write a per-class report and a per-classifier summary from hold-out result files, and return them joined."""
    lines = parse_lines(repartition_if_small(files)).where("fold IS NULL")
    label_counts = metrics.label_tallies(
        get_valid_predictions(lines), CLASSIFIER_KEYS, named=True
    )
    saved_counts = write_with_quarantine(
        label_counts, get_rejected_lines(lines), folder, "label_tallies"
    )
    report, summary = run_concurrently(
        lambda: write_table(
            metrics.class_scores(saved_counts).orderBy(*CLASSIFIER_KEYS, "label"),
            f"{folder}/class_report",
        ),
        lambda: write_table(
            metrics.overall_scores(saved_counts, CLASSIFIER_KEYS),
            f"{folder}/classifier_summary",
        ),
        spark=files.sparkSession,
    )
    return skew_aware_join(report, summary.drop("n_rows"), CLASSIFIER_KEYS)


def holdout_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report per-class precision, recall and F1 from the hold-out CSV files, with each classifier's overall scores.

    Writes ``class_report`` (sorted by label), ``classifier_summary`` and ``quarantine``.
    """
    files = read_table(spark, data_dir, "result_files")
    return report_holdout_files(
        files, resolve_output_folder(spark, out_dir, "holdout_report")
    )


def compare_fold_scores(
    scores: DataFrame, group_cols: Sequence[str], folder: str
) -> DataFrame:
    """Write the ANOVA and Tukey HSD tables for the fold scores, and return both results for each classifier pair."""
    anova, pairwise = run_concurrently(
        lambda: write_table(
            significance.anova(scores, group_cols, significance.MIN_TUKEY_P_VALUE),
            f"{folder}/anova",
        ),
        lambda: write_table(
            significance.tukey(scores, group_cols), f"{folder}/pairwise"
        ),
        spark=scores.sparkSession,
    )
    joined = pairwise.withColumnRenamed("p_value", "tukey_p").join(
        anova, [*group_cols, "metric"]
    )
    return joined.select(
        *group_cols,
        "metric",
        "a",
        "b",
        "diff",
        "f",
        col("p_value").alias("anova_p"),
        "tukey_p",
    )


def compare_fold_files(files: DataFrame, folder: str) -> DataFrame:
    """Write per-fold scores from the fold result files and compare the classifiers within each run."""
    lines = parse_lines(repartition_if_small(files)).where("fold IS NOT NULL")
    scores = metrics.summarize_predictions(get_valid_predictions(lines), FOLD_KEYS)
    return compare_fold_scores(
        write_with_quarantine(scores, get_rejected_lines(lines), folder, "fold_scores"),
        RUN_KEYS,
        folder,
    )


def compare_classifiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare classifiers from the fold CSV files using one-way ANOVA and Tukey's HSD test.

    Returns one row per run, metric and pair ``a`` < ``b``. Writes ``fold_scores``, ``anova``, ``pairwise`` and
    ``quarantine``.
    """
    files = read_table(spark, data_dir, "result_files")
    return compare_fold_files(
        files, resolve_output_folder(spark, out_dir, "compare_classifiers")
    )
