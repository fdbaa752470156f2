"""Jobs that train, tune, cross-validate and apply classifiers, starting from text.

Each job runs a stage of an ``Experiment`` and follows its directory layout. With ``mode=Mode.LOAD``
and the ``out_dir`` of a previous run, a job loads the saved models instead of fitting.

- The holdout jobs return ``(row_id, category, label, prediction)`` for each test article.
- The tuning jobs return one row per configuration, with its hyperparameters and ``mean_accuracy``
  across folds. The row flagged ``is_best`` also has the refitted model's ``holdout_accuracy``.
- The cross-validation jobs return every labelled article with its ``fold`` and ``prediction``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pigeonhole.execution import run_concurrently, repartition_if_small
from pigeonhole.operators import metrics
from pigeonhole.operators.classifier import Classifier
from pigeonhole.operators.cleaning import clean_texts
from pigeonhole.operators.configs import (
    PRESETS,
    Config,
    DecisionTree,
    NaiveBayes,
    RandomForest,
)
from pigeonhole.operators.featurizer import count_terms
from pigeonhole.operators.tuning import get_search_results
from pigeonhole.plans.corpus import multilabel_import
from pigeonhole.plans.experiment import Experiment, Mode
from pigeonhole.plans.inputs import read_article_texts, read_labelled_articles
from pigeonhole.plans.reports import compare_fold_scores
from pigeonhole.sources.lexicons import Lexicon
from pigeonhole.sources.storage import resolve_output_folder, write_table
from pigeonhole.sources.tables import read_table


def _create_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    job: str,
    mode: Mode = Mode.FIT,
) -> Experiment:
    return Experiment(
        read_table(spark, data_dir, "articles"),
        resolve_output_folder(spark, out_dir, job),
        mode,
    )


def naive_bayes_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.FIT,
) -> DataFrame:
    """Fit the Naive Bayes preset on the training split, save it, and predict on the test split."""
    with _create_experiment(
        spark, data_dir, out_dir, "naive_bayes_holdout", mode
    ) as experiment:
        return experiment.holdout(NaiveBayes(), mode)


def decision_tree_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.FIT,
) -> DataFrame:
    """Fit the decision tree preset on the training split, save it, and predict on the test split."""
    with _create_experiment(
        spark, data_dir, out_dir, "decision_tree_holdout", mode
    ) as experiment:
        return experiment.holdout(DecisionTree(), mode)


def random_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.FIT,
) -> DataFrame:
    """Fit the random forest preset on the training split, save it, and predict on the test split."""
    with _create_experiment(
        spark, data_dir, out_dir, "random_forest_holdout", mode
    ) as experiment:
        return experiment.holdout(RandomForest(), mode)


def _build_search_report(
    experiment: Experiment, config: Config, mode: Mode
) -> DataFrame:
    """Return one row per grid search configuration, with the test accuracy of the best one."""
    model = experiment.tune(config, mode)
    holdout_accuracy = (
        metrics.accuracy(experiment.test(model)).select("accuracy").scalar()
    )
    return get_search_results(model).withColumn(
        "holdout_accuracy", when(col("is_best"), holdout_accuracy)
    )


def tune_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.TUNE,
) -> DataFrame:
    """Run a 10-fold Naive Bayes grid search, then refit, save and evaluate the best model, or load it."""
    with _create_experiment(
        spark, data_dir, out_dir, "tune_naive_bayes", mode
    ) as experiment:
        return _build_search_report(experiment, NaiveBayes(), mode)


def tune_decision_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.TUNE,
) -> DataFrame:
    """Run a 10-fold decision tree grid search, then refit, save and evaluate the best model, or load it."""
    with _create_experiment(
        spark, data_dir, out_dir, "tune_decision_tree", mode
    ) as experiment:
        return _build_search_report(experiment, DecisionTree(), mode)


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.TUNE,
) -> DataFrame:
    """Run a 3-fold random forest grid search, then refit, save and evaluate the best model, or load it."""
    with _create_experiment(
        spark, data_dir, out_dir, "tune_random_forest", mode
    ) as experiment:
        return _build_search_report(experiment, RandomForest(), mode)


def cross_validate_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.FIT,
) -> DataFrame:
    """Return out-of-fold predictions from the Naive Bayes preset, saving each fold's model."""
    with _create_experiment(
        spark, data_dir, out_dir, "cross_validate_naive_bayes", mode
    ) as experiment:
        return experiment.cross_validate(NaiveBayes(), mode)


def cross_validate_decision_tree(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.FIT,
) -> DataFrame:
    """Return out-of-fold predictions from the decision tree preset, saving each fold's model."""
    with _create_experiment(
        spark, data_dir, out_dir, "cross_validate_decision_tree", mode
    ) as experiment:
        return experiment.cross_validate(DecisionTree(), mode)


def cross_validate_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.FIT,
) -> DataFrame:
    """Return out-of-fold predictions from the random forest preset, saving each fold's model."""
    with _create_experiment(
        spark, data_dir, out_dir, "cross_validate_random_forest", mode
    ) as experiment:
        return experiment.cross_validate(RandomForest(), mode)


def compare_presets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mode: Mode = Mode.FIT,
) -> DataFrame:
    """Cross-validate all three presets on the same folds and compare them with ANOVA and Tukey's test.

    Returns one row per metric and classifier pair. Also writes ``fold_scores``, ``anova`` and ``pairwise``.
    """
    with _create_experiment(
        spark, data_dir, out_dir, "compare_presets", mode
    ) as experiment:
        predictions = experiment.cross_validate_all(list(PRESETS.values()), mode)
    scores = write_table(
        metrics.summarize_predictions(predictions, ["classifier", "fold"]),
        f"{experiment.folder}/fold_scores",
    )
    return compare_fold_scores(scores, [], experiment.folder)


def multilabel_classify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each test article's categories, treating each category set as one class (label powerset).

    The reported holdout accuracy is the exact match ratio.
    """
    folder = resolve_output_folder(spark, out_dir, "multilabel_classify")
    articles = multilabel_import(spark, data_dir, folder)
    documents = articles.selectExpr(
        "doc_id AS row_id", "doc_id", "split", "categories AS category", "text"
    )
    with Experiment(documents, folder) as experiment:
        predictions = experiment.featurizer.name_predictions(
            experiment.holdout(NaiveBayes())
        )
    return predictions.selectExpr(
        "row_id AS doc_id",
        "category AS categories",
        "predicted_category AS predicted_categories",
    )


def classify_unlabelled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a category and its probability for each unlabelled article.

    Trains on the labelled articles from all splits. Writes the model, the featurizer and ``suggestions``.
    """
    with _create_experiment(
        spark, data_dir, out_dir, "classify_unlabelled"
    ) as experiment:
        model = Classifier.fit(
            experiment.vectors,
            NaiveBayes(),
            f"{experiment.folder}/models/NB_all_splits",
        )
    unlabelled = (
        read_article_texts(spark, data_dir)
        .where("category IS NULL")
        .select("row_id", "doc_id", "text")
    )
    predictions = model.predict(experiment.featurizer.weigh(count_terms(unlabelled)))
    decoded_predictions = experiment.featurizer.name_predictions(predictions)
    suggestions = decoded_predictions.select(
        "row_id", "doc_id", "predicted_category", "probability"
    )
    return write_table(suggestions, f"{experiment.folder}/suggestions")


def _compare_variants(
    spark: SparkSession, **variants: Callable[[], Experiment]
) -> DataFrame:
    """Return the weighted feature count and Naive Bayes holdout scores for each variant."""

    def evaluate(variant: str) -> DataFrame:
        with variants[variant]() as experiment:
            scores = metrics.summarize_predictions(
                experiment.holdout(NaiveBayes())
            ).where("n_rows > 0")
        return scores.select(
            lit(variant).alias("variant"),
            lit(experiment.featurizer.n_weighted_features).alias("n_features"),
            col("n_rows").alias("n_test"),
            "accuracy",
            "f1_macro",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            *(partial(evaluate, variant) for variant in variants), spark=spark
        ),
    )


def cleaner_effect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure whether text cleaning reduces the feature space and improves Naive Bayes scores.

    Returns one row per variant (``raw`` and ``cleaned``), with the weighted feature count and holdout scores.
    """
    folder = resolve_output_folder(spark, out_dir, "cleaner_effect")
    raw = read_labelled_articles(spark, data_dir)
    cleaned = clean_texts(
        repartition_if_small(raw),
        Lexicon.from_lines(read_table(spark, data_dir, "lexicon_lines")),
        "row_id",
    )
    return _compare_variants(
        spark,
        raw=lambda: Experiment(raw, f"{folder}/raw"),
        cleaned=lambda: Experiment(cleaned, f"{folder}/cleaned"),
    )


def strict_holdout_effect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how test data leakage into the featurizer affects Naive Bayes holdout scores.

    Returns one row per variant (``all_splits`` and ``training_only``), evaluated on the same test articles.
    """
    folder = resolve_output_folder(spark, out_dir, "strict_holdout_effect")
    articles = read_labelled_articles(spark, data_dir)
    return _compare_variants(
        spark,
        all_splits=lambda: Experiment(articles, f"{folder}/all_splits"),
        training_only=lambda: Experiment(
            articles, f"{folder}/training_only", strict_holdout=True
        ),
    )
