"""Significance tests and bootstrap confidence intervals for comparing classifiers.

The tests on fold scores take one row per group ``by``, ``classifier`` and ``fold``, and return results
for each metric. They are computed from each classifier's count, mean and sum of squares.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pigeonhole.execution import explode_pairs, get_shuffle_partitions
from pigeonhole.functions.distributions import (
    f_tail,
    student_two_sided_tail,
    studentized_range_tail,
)
from pigeonhole.operators.folds import DEFAULT_SEED
from pigeonhole.operators.metrics import METRICS, confusion_cells

# Differences and sums of squares below this are treated as floating-point error and count as 0.
ZERO_TOLERANCE = 1e-12
# Lower bounds for reported p-values.
MIN_P_VALUE = 1e-9
MIN_TUKEY_P_VALUE = 1e-4
_COUNTS_PER_DRAW = 1 << 22


def anova(
    scores: DataFrame, by: Sequence[str], min_p_value: float = MIN_P_VALUE
) -> DataFrame:
    """Run a one-way ANOVA across classifiers, returning ``(*by, metric, df1, df2, f, p_value, eta2)``."""
    f_stat = expr("if(df1 > 0 AND ssw > 0, (ssb / df1) / (ssw / df2), NULL)")
    test_results = _decompose_variance(scores, by).withColumn("f", f_stat)
    p_value = _clamp_p_value(
        f_tail(col("f"), col("df1"), col("df2")), min_p_value, col("f")
    )
    return test_results.select(
        *by,
        "metric",
        "df1",
        "df2",
        "f",
        p_value,
        expr("try_divide(ssb, ssb + ssw) AS eta2"),
    )


def tukey(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the Tukey-Kramer test for each pair of classifiers, with Hedges' g as the effect size."""
    pairs = explode_pairs(_decompose_variance(scores, by), "classifiers").selectExpr(
        "*",
        f"{_snap_to_zero('a.mean - b.mean')} AS diff",
        "if(ssw > 0, sqrt(ssw / df2 * (1 / a.n + 1 / b.n)), NULL) AS se",
        "diff / se AS t",
        f"if(a.squares + b.squares < {ZERO_TOLERANCE}, NULL, sqrt((a.squares + b.squares) / (a.n + b.n - 2))) AS pooled",
    )
    tail_prob = studentized_range_tail(
        expr("sqrt(2) * abs(t)"), col("df1") + 1, col("df2")
    )
    return pairs.withColumn(
        "p_value", _clamp_p_value(tail_prob, MIN_TUKEY_P_VALUE, col("t"))
    ).selectExpr(
        *by,
        "metric",
        "a.classifier AS a",
        "b.classifier AS b",
        "a.mean AS mean_a",
        "b.mean AS mean_b",
        "diff",
        "se",
        "t",
        "p_value",
        "diff / pooled * (1 - 3 / (4 * (a.n + b.n) - 9)) AS hedges",
    )


def paired_t_tests(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run a paired t-test for each pair of classifiers over the folds they have in common."""
    per_fold = (
        _unpivot_metrics(scores, by)
        .groupBy(*by, "metric", "fold")
        .agg(collect_list(struct("classifier", "score")).alias("classifiers"))
    )
    differences = explode_pairs(per_fold, "classifiers").selectExpr(
        *by,
        "metric",
        "a.classifier AS a",
        "b.classifier AS b",
        "a.score - b.score AS difference",
    )
    moments = differences.groupBy(*by, "metric", "a", "b").agg(
        expr("int(count(*)) AS n_folds"),
        expr(f"{_snap_to_zero('avg(difference)')} AS mean_diff"),
        expr("var_pop(difference) * count(*) AS squares"),
    )
    t_stat = expr(
        f"if(squares < {ZERO_TOLERANCE}, NULL, mean_diff / sqrt(squares / (n_folds - 1) / n_folds))"
    )
    tail_prob = student_two_sided_tail(col("t"), col("n_folds") - 1)
    return (
        moments.withColumn("t", t_stat)
        .drop("squares")
        .select("*", _clamp_p_value(tail_prob, MIN_P_VALUE, col("t")))
    )


def mcnemar(agreement: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run McNemar's exact two-sided test on the output of ``metrics.pairwise_agreement``.

    It compares individual samples, so unlike the tests on fold scores it needs neither multiple folds nor
    normally distributed scores. The binomial tail is computed from the equivalent F distribution tail.
    """
    min_discordant = least("only_a_right", "only_b_right")
    max_discordant = greatest("only_a_right", "only_b_right")
    tail_prob = f_tail(
        when(max_discordant > min_discordant, max_discordant / (min_discordant + 1)),
        2 * (min_discordant + 1),
        2 * max_discordant,
    )
    p_value = _clamp_p_value(
        least(2 * tail_prob, lit(1.0)), MIN_P_VALUE, max_discordant
    )
    return agreement.select(*by, "a", "b", "only_a_right", "only_b_right", p_value)


def bootstrap_macro_f1(
    predictions: DataFrame,
    by: Sequence[str],
    n_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return macro F1 with a percentile bootstrap confidence interval as ``(*by, n_rows, f1_macro, low, high)``.

    Sampling rows with replacement is equivalent to one multinomial draw over the confusion matrix cells.
    Rows therefore only need to be counted, and the cost of resampling is independent of the row count.
    """
    by = list(by)

    def estimate_interval(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["label", "prediction"])
        counts = cells["n"].to_numpy()
        rng = np.random.default_rng([seed, abs(int(cells["group_hash"].iloc[0]))])
        batch_size = max(_COUNTS_PER_DRAW // len(counts), 1)
        scores = [
            _macro_f1(
                cells,
                rng.multinomial(
                    counts.sum(),
                    counts / counts.sum(),
                    min(batch_size, n_resamples - offset),
                ),
            )
            for offset in range(0, n_resamples, batch_size)
        ]
        low, high = np.quantile(
            np.concatenate(scores),
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
        )
        return (
            cells[by]
            .head(1)
            .assign(
                n_rows=counts.sum(),
                f1_macro=_macro_f1(cells, counts[None]),
                low=low,
                high=high,
            )
        )

    result_schema = StructType.fromDDL(
        "n_rows bigint, f1_macro double, low double, high double"
    )
    confusion_matrices = confusion_cells(predictions, by).withColumn(
        "group_hash", xxhash64(*by)
    )
    groups = confusion_matrices.repartition(
        get_shuffle_partitions(predictions.sparkSession), *by
    ).groupBy(by)
    return groups.applyInPandas(
        estimate_interval, StructType([*predictions.select(by).schema, *result_schema])
    )


def _macro_f1(cells: pd.DataFrame, counts: np.ndarray) -> np.ndarray:
    """Compute macro F1 for each row of ``counts``, where a row holds one count per confusion matrix cell."""
    labels, inverse_idx = np.unique(
        cells[["label", "prediction"]].to_numpy(), return_inverse=True
    )
    true_idx, pred_idx = inverse_idx.reshape(-1, 2).T

    def sum_per_label(label_idx: np.ndarray, cell_counts: np.ndarray) -> np.ndarray:
        bins = np.arange(len(counts))[:, None] * len(labels) + label_idx
        return np.bincount(
            bins.ravel(), cell_counts.ravel(), len(counts) * len(labels)
        ).reshape(len(counts), -1)

    denominator = sum_per_label(true_idx, counts) + sum_per_label(pred_idx, counts)
    true_positives = sum_per_label(true_idx, counts * (true_idx == pred_idx))
    return (2 * true_positives / np.maximum(denominator, 1)).sum(
        axis=1
    ) / np.count_nonzero(denominator, axis=1)


def _unpivot_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return scores.unpivot([*by, "classifier", "fold"], list(METRICS), "metric", "score")


def _decompose_variance(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute between- and within-classifier sums of squares and each classifier's moments, per group and metric."""
    moments = (
        _unpivot_metrics(scores, by)
        .groupBy(*by, "metric", "classifier")
        .agg(
            expr("count(*) AS n"),
            expr("avg(score) AS mean"),
            expr("var_pop(score) * count(*) AS squares"),
        )
    )
    metric_window = Window.partitionBy(*by, "metric")
    grand_mean = F.sum(col("n") * col("mean")).over(metric_window) / F.sum("n").over(
        metric_window
    )
    return (
        moments.withColumn("grand_mean", grand_mean)
        .groupBy(*by, "metric")
        .agg(
            expr("int(count(*) - 1) AS df1"),
            expr("int(sum(n) - count(*)) AS df2"),
            expr(f"{_snap_to_zero('sum(n * pow(mean - grand_mean, 2))')} AS ssb"),
            expr(f"{_snap_to_zero('sum(squares)')} AS ssw"),
            expr("collect_list(struct(classifier, n, mean, squares)) AS classifiers"),
        )
    )


def _snap_to_zero(value_sql: str) -> str:
    return f"if(abs({value_sql}) < {ZERO_TOLERANCE}, 0, {value_sql})"


def _clamp_p_value(tail_prob: Column, min_p_value: float, statistic: Column) -> Column:
    return when(statistic.isNotNull(), greatest(tail_prob, lit(min_p_value))).alias(
        "p_value"
    )
