"""Classification metrics for ``(label, prediction)`` rows, grouped ``by`` run, classifier or fold.

Rows whose label or prediction is null or NaN are ignored. Every operator starts with a partial
aggregation, so a skewed run or class is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    log,
    row_number,
    try_divide,
    try_element_at,
    when,
)

from pigeonhole.execution import explode_pairs
from pigeonhole.functions.aggregates import deterministic_mean, deterministic_sum

METRICS = ("accuracy", "f1_macro", "f1_weighted")
# Metrics available for hyperparameter tuning, mapped to whether they should be maximized.
LARGER_IS_BETTER = {**dict.fromkeys(METRICS, True), "log_loss": False}
# Probabilities are clipped to this lower bound when computing log loss.
MIN_PROBABILITY = 1e-15
_F1_SQL = "2 * hits / (support + predicted)"


def filter_scorable(predictions: DataFrame) -> DataFrame:
    """Drop rows whose label or prediction is null or NaN."""
    return predictions.where(
        "label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)"
    )


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the accuracy of each group as ``(*by, n_rows, n_right, accuracy)``."""
    counts = (
        filter_scorable(predictions)
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_rows"), expr("count_if(label = prediction) AS n_right")
        )
    )
    return counts.withColumn("accuracy", try_divide("n_right", "n_rows"))


def label_tallies(
    predictions: DataFrame, by: Sequence[str] = (), named: bool = False
) -> DataFrame:
    """Return ``(*by, label, support, predicted, hits)`` for each true or predicted label.

    The counts are additive across folds and batches, and are enough to derive the per-class and overall
    scores. If ``named`` is set, also include the label's first ``category`` in code point order.
    """
    category_sql = "category" if named else "string(NULL)"
    outcomes = filter_scorable(predictions).selectExpr(
        *by,
        f"""stack(2, label, 1, 0, int(label = prediction), {category_sql}, prediction, 0, 1, 0, NULL)
            AS (label, support, predicted, hits, category)""",
    )
    sums = [
        F.sum(col_name).alias(col_name) for col_name in ("support", "predicted", "hits")
    ]
    return outcomes.groupBy(*by, "label").agg(
        *sums, *([F.min("category").alias("category")] if named else [])
    )


def class_scores(label_counts: DataFrame) -> DataFrame:
    """Return ``precision``, ``recall``, ``f1`` and ``support`` for each label with non-zero support."""
    return label_counts.where("support > 0").selectExpr(
        "* EXCEPT (support, predicted, hits)",
        "coalesce(try_divide(hits, predicted), 0) AS precision",
        "hits / support AS recall",
        f"{_F1_SQL} AS f1",
        "support",
    )


def overall_scores(label_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, n_rows, accuracy, f1_macro, f1_weighted)``. Predicted labels with no support have an F1 of 0."""
    return label_counts.groupBy(*by).agg(
        expr("coalesce(sum(support), 0) AS n_rows"),
        expr("sum(hits) / sum(support) AS accuracy"),
        deterministic_mean(expr(_F1_SQL)).alias("f1_macro"),
        (deterministic_sum(expr(f"{_F1_SQL} * support")) / F.sum("support")).alias(
            "f1_weighted"
        ),
    )


def summarize_predictions(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the overall scores for each group of predictions."""
    return overall_scores(label_tallies(predictions, by), by)


def log_loss(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, n_rows, log_loss)``, using the true label's entry in each row's ``probabilities`` map."""
    loss = -log(
        greatest(try_element_at("probabilities", "label"), lit(MIN_PROBABILITY))
    )
    return (
        filter_scorable(predictions)
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), deterministic_mean(loss).alias("log_loss"))
    )


def validate_metric_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``names`` is empty or contains an unknown metric."""
    if not names or not set(names) <= LARGER_IS_BETTER.keys():
        raise ValueError(
            f"Cannot tune by {list(names)}: choose among {', '.join(LARGER_IS_BETTER)}."
        )


def compute_metrics(
    predictions: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Return ``(*by, n_rows, *names)``. Combining log loss with other metrics scans the predictions twice."""
    validate_metric_names(names)
    count_metrics = set(names) - {"log_loss"}
    metric_dfs = (
        [
            (
                accuracy(predictions, by)
                if count_metrics == {"accuracy"}
                else summarize_predictions(predictions, by)
            )
        ]
        if count_metrics
        else []
    )
    metric_dfs += [log_loss(predictions, by)] if "log_loss" in names else []
    return reduce(
        lambda left, right: left.join(right, [*by, "n_rows"]), metric_dfs
    ).select(*by, "n_rows", *names)


def f1_across_folds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each label's mean, min, max and pooled F1 over the folds where it is a true or predicted label."""
    return (
        label_tallies(predictions, [*by, "fold"])
        .groupBy(*by, "label")
        .agg(
            expr("int(count(*)) AS n_folds"),
            expr("sum(support) AS support"),
            expr(f"avg({_F1_SQL}) AS mean_f1"),
            expr(f"min({_F1_SQL}) AS min_f1"),
            expr(f"max({_F1_SQL}) AS max_f1"),
            expr("2 * sum(hits) / sum(support + predicted) AS pooled_f1"),
        )
    )


def confusion_cells(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``(*by, label, prediction, n)`` for each non-zero cell of the confusion matrix."""
    return (
        filter_scorable(predictions)
        .groupBy(*by, "label", "prediction")
        .agg(count("*").alias("n"))
    )


def ranked_confusions(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return confusion matrix cells with their ``share`` of the true label, ranking misclassifications by count."""
    is_correct = col("label") == col("prediction")
    error_window = Window.partitionBy(*by).orderBy(
        is_correct, desc("n"), "label", "prediction"
    )
    error_rank = when(~is_correct, row_number().over(error_window))
    ranked = confusion_cells(predictions, by).withColumn("error_rank", error_rank)
    share = col("n") / F.sum("n").over(Window.partitionBy(*by, "label"))
    return ranked.select(
        *by, "label", "prediction", "n", share.alias("share"), "error_rank"
    )


def label_names(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return distinct ``(*by, label, category)`` rows, flagged ``ambiguous`` where the mapping isn't one-to-one."""
    valid_rows = predictions.where(
        "category IS NOT NULL AND label IS NOT NULL AND NOT isnan(label)"
    )
    categories_per_label = count("*").over(Window.partitionBy(*by, "label"))
    labels_per_category = count("*").over(Window.partitionBy(*by, "category"))
    pairs = valid_rows.select(*by, "label", "category").distinct()
    return pairs.withColumn(
        "ambiguous", (categories_per_label > 1) | (labels_per_category > 1)
    )


def multilabel_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy against each row's label, against any label of its ``doc_id``, and the best achievable accuracy."""
    article_counts = (
        label_tallies(predictions, [*by, "doc_id"])
        .where("support > 0")
        .groupBy(*by, "doc_id")
        .agg(
            F.sum("support").alias("n"),
            F.sum("hits").alias("n_own"),
            F.sum("predicted").alias("n_any"),
            F.max("support").alias("n_best"),
        )
    )
    return article_counts.groupBy(*by).agg(
        expr("sum(n) AS n_rows"),
        expr("count(*) AS n_articles"),
        expr("sum(n_own) / sum(n) AS accuracy"),
        expr("sum(n_any) / sum(n) AS any_label_accuracy"),
        expr("sum(n_best) / sum(n) AS best_possible"),
    )


def pairwise_agreement(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each classifier pair ``a`` and ``b``, count the shared samples that both, one or neither predicted correctly.

    A sample is identified by ``doc_id`` and label. Each classifier's predictions are deduplicated by keeping
    the latest, with ties going to the lowest prediction. Samples are aggregated by prediction pattern first,
    so pairs are generated per pattern rather than per sample.
    """
    sample_key = [*by, "doc_id", "label"]
    latest_predictions = (
        filter_scorable(predictions)
        .groupBy(*sample_key, "classifier")
        .agg(
            expr(
                "min_by(prediction, struct(-unix_micros(scored_at), prediction)) AS prediction"
            )
        )
    )
    samples = latest_predictions.groupBy(*sample_key).agg(
        expr("sort_array(collect_list(struct(classifier, prediction))) AS answers")
    )
    # A pattern records only which classifiers were correct and which agreed, so it is independent of label values.
    pattern_sql = """transform(answers, answer -> struct(
        answer.classifier AS name,
        answer.prediction = label AS is_right,
        array_position(answers.prediction, answer.prediction) AS choice)) AS pattern"""
    pattern_counts = (
        samples.selectExpr(*by, pattern_sql)
        .groupBy(*by, "pattern")
        .agg(count("*").alias("n"))
    )
    outcomes = {
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "NOT a.is_right AND b.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
        "n_same": "a.choice = b.choice",
    }
    pairs = explode_pairs(pattern_counts, "pattern").groupBy(
        *by, col("a.name").alias("a"), col("b.name").alias("b")
    )
    return pairs.agg(
        *(
            expr(f"sum(if({condition}, n, 0)) AS {name}")
            for name, condition in outcomes.items()
        )
    )
