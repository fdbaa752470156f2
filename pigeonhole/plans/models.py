"""Jobs for cross-validating, fitting and inspecting models on precomputed term vectors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit, when

from pigeonhole.execution import run_concurrently
from pigeonhole.operators import metrics, naive_bayes
from pigeonhole.operators.classifier import Classifier, Trainer
from pigeonhole.operators.configs import (
    PARAM_GRIDS,
    Config,
    DecisionTree,
    NaiveBayes,
    RandomForest,
)
from pigeonhole.operators.corpus import TEST, TRAINING
from pigeonhole.operators.folds import Folds
from pigeonhole.operators.scoring import ProbabilityOutput
from pigeonhole.operators.trees import forest
from pigeonhole.operators.tuning import (
    GridSearchResult,
    get_required_listing,
    get_search_results,
    build_param_columns,
)
from pigeonhole.operators.vectors import filter_valid_vectors
from pigeonhole.plans.inputs import read_labelled_vectors
from pigeonhole.plans.outputs import write_with_quarantine
from pigeonhole.plans.resumable import ResumableCrossValidation
from pigeonhole.sources.storage import resolve_output_folder, write_table
from pigeonhole.sources.tables import read_table

# Feature counts from 50 to 16000, combining three log-spaced steps with three linearly spaced steps.
FEATURE_BUDGETS = (50, 342, 2339, 5367, 10683, 16000)


def kfold_split(
    spark: SparkSession, data_dir: str, folds: Folds = Folds()
) -> DataFrame:
    """Assign articles to folds deterministically, using a seeded hash of ``doc_id``.

    Duplicates of an article share a fold, which prevents leakage between the training and validation sets.
    """
    return folds.assign(
        read_table(spark, data_dir, "articles").select("row_id", "doc_id")
    )


def write_partitioned_by_fold(
    vectors: DataFrame, folder: str, folds: Folds = Folds()
) -> DataFrame:
    """Write vectors partitioned by ``fold``, quarantine those without a valid fold, and return the written rows.

    The fold is stored in the partition path, ``folds/fold=i``, not in the data files. That partition is fold i's
    validation set and the others form its training set; ``Folds.sets`` provides both as DataFrames.
    """
    return write_with_quarantine(
        folds.members(vectors), folds.strays(vectors), folder, "folds", ["fold"]
    )


def kfold_by_column(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition the vectors by their fold column and return the training and validation set sizes per label.

    Returns one row per fold and label. Zero counts are included to expose labels missing from a training set.
    """
    vectors = filter_valid_vectors(read_table(spark, data_dir, "term_vectors"))
    return Folds().set_sizes(
        write_partitioned_by_fold(
            vectors, resolve_output_folder(spark, out_dir, "kfold_by_column")
        )
    )


def cv_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate every Naive Bayes configuration on the training vectors' predefined folds.

    The selector, scaler and classifier are all fitted without the held-out fold. Each row also includes its
    configuration's unweighted mean accuracy across folds.
    """
    grid = PARAM_GRIDS["NB"]
    training_vectors = grid.folds.members(
        read_labelled_vectors(spark, data_dir, TRAINING)
    )
    scores = GridSearchResult.run(training_vectors, grid).scores
    return scores.select(
        "config_no",
        "fold",
        *build_param_columns(grid),
        "n_rows",
        "accuracy",
        "mean_accuracy",
    )


def cv_best_refit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune Naive Bayes on the predefined folds, refit and save the best model, and predict on the test split.

    Every row includes the best ``config_no``. If no fold could be scored, no configuration is selected and the
    result is empty.
    """
    grid = PARAM_GRIDS["NB"]
    training_vectors = grid.folds.members(
        read_labelled_vectors(spark, data_dir, TRAINING)
    )
    search = GridSearchResult.run(training_vectors, grid, tie_tolerance=1e-9)
    model = search.refit(
        f"{resolve_output_folder(spark, out_dir, 'cv_best_refit')}/models/NB"
    )
    predictions = model.predict(read_labelled_vectors(spark, data_dir, TEST)).select(
        "row_id", "label", "prediction"
    )
    return predictions.withColumn(
        "config_no", lit(search.best_config_no).cast("int")
    ).where("config_no IS NOT NULL")


def tune_by_metric(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classifier: str = NaiveBayes.name,
    metric_names: Sequence[str] = tuple(metrics.LARGER_IS_BETTER),
) -> DataFrame:
    """Tune a classifier on the predefined folds, then refit, save and evaluate the best model for each metric.

    Returns one row per metric and configuration, with ``mean_metric`` across folds. The ``is_best`` row also has
    that metric on the test split. All metrics share one grid search. The result is empty if no fold could be scored.
    """
    grid = PARAM_GRIDS[classifier]
    folder = resolve_output_folder(spark, out_dir, "tune_by_metric")
    training_vectors, test_vectors = (
        read_labelled_vectors(spark, data_dir, split) for split in (TRAINING, TEST)
    )
    search = GridSearchResult.run(
        grid.folds.members(training_vectors),
        grid,
        tie_tolerance=1e-9,
        metrics=metric_names,
    )

    def refit_and_evaluate(metric: str) -> DataFrame:
        model = search.by(metric).refit(f"{folder}/models/{classifier}_by_{metric}")
        holdout_score = (
            metrics.compute_metrics(
                model.predict(test_vectors, get_required_listing([metric])),
                [],
                [metric],
            )
            .select(metric)
            .scalar()
        )
        mean_scores = (
            get_search_results(model)
            .withColumnRenamed(f"mean_{metric}", "mean_metric")
            .dropna(subset="mean_metric")
        )
        holdout_col = when(col("is_best"), holdout_score).alias("holdout_metric")
        return mean_scores.select(lit(metric).alias("metric_name"), "*", holdout_col)

    return reduce(
        DataFrame.union,
        run_concurrently(
            *(partial(refit_and_evaluate, metric) for metric in metric_names),
            spark=spark,
        ),
    )


def cv_fold_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a Naive Bayes model and its predictions for each predefined fold, and return per-fold scores.

    Rerunning with the same ``out_dir`` and the same vectors skips folds that are already complete.
    """
    folder = resolve_output_folder(spark, out_dir, "cv_fold_models")
    cross_validation = ResumableCrossValidation(
        read_labelled_vectors(spark, data_dir), NaiveBayes(), folder
    )
    cross_validation.attempt()
    return metrics.summarize_predictions(cross_validation.predictions(), ["fold"])


def feature_budget_sweep(
    spark: SparkSession, data_dir: str, budgets: Sequence[int] = FEATURE_BUDGETS
) -> DataFrame:
    """Compute Naive Bayes hold-out scores for different numbers of selected features.

    Returns one row per budget. All budgets take their top features from one ranking and share one pass over the vectors.
    """
    configs = [NaiveBayes(num_features=budget) for budget in budgets]
    model = Trainer.prepare(
        read_labelled_vectors(spark, data_dir, TRAINING), configs
    ).fit(configs)
    scores = metrics.summarize_predictions(
        model.predict(read_labelled_vectors(spark, data_dir, TEST)), ["config_no"]
    )
    budget = get(lit(list(budgets)), "config_no")
    return scores.select(
        budget.alias("num_features"), col("n_rows").alias("n_test"), *metrics.METRICS
    )


def _fit_and_save(
    spark: SparkSession, data_dir: str, folder: str, config: Config
) -> Classifier:
    return Classifier.fit(
        read_labelled_vectors(spark, data_dir, TRAINING),
        config,
        f"{folder}/models/{config.name}",
    )


def naive_bayes_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the Naive Bayes preset, and return the saved model's priors and likelihoods.

    Returns one row per label and selected feature, using the original feature index. Values are natural logarithms.
    """
    model = _fit_and_save(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir, "naive_bayes_model"),
        NaiveBayes(),
    )
    return naive_bayes.parameters(model.tables, model.configs).drop(
        "held_out", "config_no"
    )


def grow_decision_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a Gini decision tree, evaluating every split threshold, and return its nodes as decision rules.

    The root is node 1. From node i, rows whose unscaled ``feature`` is at most ``threshold`` go to node 2i and
    the rest go to 2i + 1. Both columns are null for leaf nodes.
    """
    folder = resolve_output_folder(spark, out_dir, "grow_decision_tree")
    model = _fit_and_save(spark, data_dir, folder, DecisionTree(max_bins=None))
    return model.tables["nodes"].select(
        "node_id", "depth", "n_rows", "prediction", "feature", "threshold"
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute feature importances for the random forest preset, alongside each feature's chi-square rank.

    Importances sum to 1. Features that no tree splits on are omitted.
    """
    model = _fit_and_save(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir, "forest_feature_importance"),
        RandomForest(),
    )
    chi2_ranks = model.tables["selection"].select(
        "feature", col("rank").alias("chi2_rank")
    )
    return chi2_ranks.join(forest.feature_importances(model.tables["nodes"]), "feature")


def forest_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the random forest preset, and export its trees as a plain table for external scoring.

    See ``forest.portable_nodes`` for the schema and scoring procedure. Writes ``forest_nodes``.
    """
    folder = resolve_output_folder(spark, out_dir, "forest_export")
    model = _fit_and_save(spark, data_dir, folder, RandomForest())
    return write_table(
        forest.portable_nodes(model.tables["nodes"]), f"{folder}/forest_nodes"
    )


def tree_class_probabilities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the decision tree and random forest, and predict class probabilities for the test vectors.

    Returns one row per classifier, vector and ``candidate`` label with a non-zero probability, which is the label's
    proportion in the vector's leaf node, averaged across trees. Writes both models and ``probabilities``.
    """
    folder = resolve_output_folder(spark, out_dir, "tree_class_probabilities")
    configs = [DecisionTree(max_bins=None), RandomForest()]
    trainer = Trainer.prepare(read_labelled_vectors(spark, data_dir, TRAINING), configs)

    def fit_and_predict(config: Config) -> DataFrame:
        model = trainer.fit([config], f"{folder}/models/{config.name}")
        predictions = model.predict(
            read_labelled_vectors(spark, data_dir, TEST), ProbabilityOutput.ALL_LABELS
        )
        candidates = explode("probabilities").alias("candidate", "probability")
        return predictions.select(
            lit(config.name).alias("classifier"), "row_id", candidates, "prediction"
        )

    tree_probabilities, forest_probabilities = run_concurrently(
        *(partial(fit_and_predict, config) for config in configs), spark=spark
    )
    return write_table(
        tree_probabilities.union(forest_probabilities), f"{folder}/probabilities"
    )
