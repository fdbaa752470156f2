"""Jobs for article featurization, vector validation, feature selection and feature scaling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit

from pigeonhole.execution import run_concurrently, repartition_if_small
from pigeonhole.functions.sparse import explode_vectors
from pigeonhole.operators import featurizer, scaling, selection
from pigeonhole.operators.configs import DecisionTree, NaiveBayes
from pigeonhole.operators.corpus import (
    TEST,
    TRAINING,
    in_split,
    find_incomplete_articles,
)
from pigeonhole.operators.featurizer import Featurizer, count_terms
from pigeonhole.operators.folds import Folds
from pigeonhole.operators.training_set import ALL_ROWS, TrainingSet
from pigeonhole.operators.vectors import filter_valid_vectors, with_validation_status
from pigeonhole.operators.vocabulary import map_features_to_tokens
from pigeonhole.plans.experiment import Experiment
from pigeonhole.plans.inputs import (
    read_article_texts,
    read_labelled_articles,
    read_labelled_vectors,
)
from pigeonhole.plans.outputs import write_with_quarantine
from pigeonhole.sources.model_store import save_model
from pigeonhole.sources.storage import materialize, resolve_output_folder, write_table
from pigeonhole.sources.tables import read_table

log = logging.getLogger(__name__)
MIN_CHI_SQUARE_P_VALUE = 1e-300


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based label indices to categories in descending order of frequency.

    Ties are broken by code point order. The labels match those assigned by the featurizer.
    """
    return featurizer.index_categories(
        materialize(featurizer.category_sizes(read_labelled_articles(spark, data_dir)))
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each article's tokens per hash bucket.

    Returns one ``(row_id, feature, n)`` row per non-empty bucket, after stop word removal.
    """
    return featurizer.bucket_counts(
        count_terms(repartition_if_small(read_article_texts(spark, data_dir))), "row_id"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hash bucket's document frequency and inverse document frequency.

    With N labelled articles, ``idf`` is ln((N + 1) / (doc_freq + 1)), or 0 if the bucket occurs in only one article.
    """
    return featurizer.idf_table(
        count_terms(repartition_if_small(read_labelled_articles(spark, data_dir)))
    )


def featurize_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the featurizer, write each labelled article's TF-IDF vector, and return the non-zero weights.

    The featurizer is fitted on all splits. Writes ``models/featurizer`` and ``vectors`` (partitioned by split,
    including all-zero vectors). Articles with a missing category or text are written to ``quarantine``.
    """
    folder = resolve_output_folder(spark, out_dir, "featurize_corpus")
    articles = read_table(spark, data_dir, "articles")
    with Experiment(articles, folder) as experiment:
        vectors = write_with_quarantine(
            experiment.vectors,
            find_incomplete_articles(articles),
            folder,
            "vectors",
            ["split"],
        )
    return explode_vectors(vectors, "row_id", "split", "label").select(
        "row_id", "feature", "split", "label", "weight"
    )


def apply_saved_featurizer(texts: DataFrame, folder: str) -> DataFrame:
    """Transform new texts with the featurizer saved in ``folder`` and report any unknown categories."""
    model = Featurizer.load(texts.sparkSession, f"{folder}/models/featurizer")
    n_unknown = write_table(
        model.unknown_categories(texts), f"{folder}/unknown_categories"
    ).count()
    if n_unknown:
        log.warning(
            "%d categories are unknown to the featurizer; see %s/unknown_categories",
            n_unknown,
            folder,
        )
    return model.transform(count_terms(repartition_if_small(texts)))


def featurize_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a featurizer on the training split only, then load it and transform the test articles.

    Returns one row per non-zero weight. Categories not seen in training get a null ``label`` and are written to
    ``unknown_categories``.
    """
    folder = resolve_output_folder(spark, out_dir, "featurize_with_saved_model")
    training_articles = in_split(
        read_labelled_articles(spark, data_dir), TRAINING
    ).select("category", "text")
    Featurizer.fit(
        materialize(count_terms(repartition_if_small(training_articles))),
        f"{folder}/models/featurizer",
    )
    vectors = apply_saved_featurizer(
        in_split(read_article_texts(spark, data_dir), TEST), folder
    )
    return explode_vectors(vectors, "row_id", "label").select(
        "row_id", "feature", "label", "weight"
    )


def vector_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the labelled vectors, write the valid ones to a narrow table and quarantine the rest.

    ``status`` is ``ok`` or the first failed check: ``bad_label``, ``no_vector``, ``ragged``, ``bad_index`` or
    ``bad_weight``. Writes ``sound_vectors`` and ``quarantine``.
    """
    folder = resolve_output_folder(spark, out_dir, "vector_validation")
    vectors = read_table(spark, data_dir, "term_vectors")
    valid_vectors, invalid_vectors = run_concurrently(
        lambda: write_table(filter_valid_vectors(vectors), f"{folder}/sound_vectors"),
        lambda: write_table(
            with_validation_status(vectors).where("status != 'ok'"),
            f"{folder}/quarantine",
        ),
        spark=spark,
    )
    valid_statuses = valid_vectors.selectExpr(
        "row_id",
        "'ok' AS status",
        "size(filter(weights, weight -> weight > 0)) AS n_nonzero",
    )
    return valid_statuses.unionByName(
        invalid_vectors.select("row_id", "status"), allowMissingColumns=True
    )


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square independence test between each feature and the label on the training vectors.

    Each distinct weight is treated as a category, so ``dof`` varies and only ``p_value`` is comparable across features.
    """
    chi2_results = selection.chi_square_tests(
        TrainingSet.count(read_labelled_vectors(spark, data_dir, TRAINING))
    )
    p_value = greatest(exp("log_p"), lit(MIN_CHI_SQUARE_P_VALUE))
    return chi2_results.select("feature", "statistic", "dof", p_value.alias("p_value"))


def chi2_select(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_features: int = NaiveBayes.num_features,
) -> DataFrame:
    """Select and save the top features by chi-square test, and write all vectors sliced to those features.

    Returns one row per selected feature, with its ``rank`` by p-value and its ``position`` in the sliced vectors.
    The selector is fitted on the training split only. Writes ``models/selection`` and ``selected_vectors``.
    """
    folder = resolve_output_folder(spark, out_dir, "chi2_select")
    vectors = read_labelled_vectors(spark, data_dir)
    selected_features = selection.select_features(
        TrainingSet.count(in_split(vectors, TRAINING)), num_features
    )
    sliced_vectors = selection.slice_vectors(
        vectors, selection.collect_selection(selected_features)[ALL_ROWS]
    )
    tables = {"selection": selection.with_positions(selected_features)}
    saved_model, _ = run_concurrently(
        lambda: save_model(
            f"{folder}/models/selection",
            "selection",
            {"num_features": num_features},
            tables,
        ),
        lambda: write_table(sliced_vectors, f"{folder}/selected_vectors", ["split"]),
        spark=spark,
    )
    return saved_model.tables["selection"].select("feature", "rank", "position")


def selection_stability(
    spark: SparkSession, data_dir: str, num_features: int = DecisionTree.num_features
) -> DataFrame:
    """Refit the selector per fold and return each feature's selection count and its best and worst rank.

    A feature selected in only a few folds depends on a small number of rows. Folds with an empty validation or
    training set are skipped.
    """
    folds = Folds()
    training_set = TrainingSet.count(
        folds.members(read_labelled_vectors(spark, data_dir, TRAINING)),
        [*folds.numbers, ALL_ROWS],
    )
    valid_folds = [
        fold
        for fold in folds.numbers
        if 0 < training_set.n_rows[fold] < training_set.n_rows[ALL_ROWS]
    ]
    selected_features = selection.select_features(
        training_set.only(folds.numbers), num_features
    )
    return (
        selected_features.where(col("held_out").isin(valid_folds))
        .groupBy("feature")
        .agg(
            count("*").cast("int").alias("n_folds"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
        )
    )


def selected_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_features: int = NaiveBayes.num_features,
) -> DataFrame:
    """Map the selected hash buckets back to tokens, along with the category associated with each token.

    Returns one row per training token in a selected bucket, so colliding tokens share a ``feature`` and ``rank``.
    """
    articles = read_labelled_articles(spark, data_dir)
    with Experiment(
        articles, resolve_output_folder(spark, out_dir, "selected_terms")
    ) as experiment:
        selected_features = selection.select_features(
            TrainingSet.count(in_split(experiment.vectors, TRAINING)), num_features
        )
    return map_features_to_tokens(
        repartition_if_small(in_split(articles, TRAINING)), selected_features
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a min-max scaler on the training split, then apply it to the vectors of all splits.

    Returns one row per non-zero scaled value. A feature that is constant in training always scales to 0.5, and
    values outside the training range are not clipped.
    """
    model_path = (
        f"{resolve_output_folder(spark, out_dir, 'minmax_scale')}/models/scaler"
    )
    vectors = read_labelled_vectors(spark, data_dir)
    saved_model = save_model(
        model_path,
        "scaler",
        {},
        {"ranges": scaling.compute_feature_ranges(in_split(vectors, TRAINING))},
    )
    scaled_entries = scaling.min_max_scale_entries(
        vectors, saved_model.tables["ranges"], "row_id", "split"
    )
    return scaled_entries.select("row_id", "feature", "split", "scaled")


def approx_feature_bins(
    spark: SparkSession, data_dir: str, bins: int = DecisionTree.max_bins
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each feature's non-zero training weights.

    Features with fewer weights than bins need no binning and are omitted.
    """
    return scaling.quantile_edges(
        read_labelled_vectors(spark, data_dir, TRAINING), bins
    )
