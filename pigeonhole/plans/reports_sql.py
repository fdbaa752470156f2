"""DuckDB reference queries for the report jobs that can be expressed in SQL."""

from pigeonhole.plans.inputs_sql import RESULT_LINES

HAS_LABEL_AND_PREDICTION = "NOT isnan(label) AND NOT isnan(prediction)"


def _build_scoring_ctes(source: str, group_cols: str) -> str:
    """Build CTEs for per-label counts (``tallies``), per-class metrics (``classes``) and per-group ``scores``."""
    return f"""
used AS (SELECT * FROM {source} WHERE {HAS_LABEL_AND_PREDICTION}),
truths AS (
    SELECT {group_cols}, label, min(category) AS category, count(*) AS support, count(*) FILTER (label = prediction) AS hits
    FROM used GROUP BY {group_cols}, label
),
guesses AS (SELECT {group_cols}, prediction AS label, count(*) AS predicted FROM used GROUP BY {group_cols}, prediction),
tallies AS (
    SELECT *, 2 * hits / (support + predicted) AS f1
    FROM (
        SELECT {group_cols}, label, category,
            coalesce(support, 0) AS support, coalesce(predicted, 0) AS predicted, coalesce(hits, 0) AS hits
        FROM truths FULL JOIN guesses USING ({group_cols}, label)
    )
),
classes AS (
    SELECT {group_cols}, label, category, if(predicted = 0, 0, hits / predicted) AS precision, hits / support AS recall,
        f1, support
    FROM tallies WHERE support > 0
),
scores AS (
    SELECT {group_cols}, sum(support)::BIGINT AS n_rows, sum(hits) / sum(support) AS accuracy, avg(f1) AS f1_macro,
        sum(f1 * support) / sum(support) AS f1_weighted
    FROM tallies GROUP BY {group_cols}
)"""


def _f_tail(f_stat: str, df1: str, df2: str) -> str:
    """Build SQL for the F distribution's upper tail, applying Simpson's rule to the trigonometric beta integral."""
    upper_limit = f"asin(sqrt({df2} / ({df2} + {df1} * {f_stat})))"
    integrand = f"pow(sin({upper_limit} * i / 2000), {df2} - 1) * pow(cos({upper_limit} * i / 2000), {df1} - 1)"
    weighted_sum = f"list_sum(list_transform(range(2001), lambda i: if(i IN (0, 2000), 1, 2 + i % 2 * 2) * {integrand}))"
    normalizer = (
        f"exp(lgamma(({df1} + {df2}) / 2) - lgamma({df1} / 2) - lgamma({df2} / 2))"
    )
    return f"CASE WHEN {f_stat} IS NOT NULL THEN greatest(1e-9, 2 * {normalizer} * {weighted_sum} * {upper_limit} / 6000) END"


_HOLDOUT_SCORING_CTES = _build_scoring_ctes("holdout_predictions", "run_id, classifier")
_FOLD_SCORING_CTES = _build_scoring_ctes("fold_predictions", "run_id, classifier, fold")
FOLD_FILES = f"""
{RESULT_LINES}, {_build_scoring_ctes("(SELECT * FROM result_lines WHERE fold IS NOT NULL)", "run_id, classifier, fold")}"""
_SCORES_BY_METRIC_CTE = "samples AS (UNPIVOT scores ON accuracy, f1_macro, f1_weighted INTO NAME metric VALUE score)"

CLASS_SCORES = f"WITH {_HOLDOUT_SCORING_CTES} SELECT * FROM classes"

CLASSIFIER_SCORES = f"WITH {_HOLDOUT_SCORING_CTES} SELECT * FROM scores"

FOLD_SCORES = f"WITH {_FOLD_SCORING_CTES} SELECT * FROM scores"

_ANOVA_OF_SCORES = f"""
{_SCORES_BY_METRIC_CTE},
centred AS (
    SELECT *, avg(score) OVER (PARTITION BY run_id, metric, classifier) AS own_mean,
        avg(score) OVER (PARTITION BY run_id, metric) AS grand_mean
    FROM samples
),
squares AS (
    SELECT run_id, metric, count(DISTINCT classifier)::INTEGER - 1 AS df1, count(*)::INTEGER - df1 - 1 AS df2,
        sum((own_mean - grand_mean) ** 2) AS raw_ssb, sum((score - own_mean) ** 2) AS raw_ssw,
        if(raw_ssb < 1e-12, 0, raw_ssb) AS ssb, if(raw_ssw < 1e-12, 0, raw_ssw) AS ssw,
        (ssb / nullif(df1, 0)) / (nullif(ssw, 0) / df2) AS f
    FROM centred GROUP BY run_id, metric
)
SELECT run_id, metric, df1, df2, f, {_f_tail("f", "df1", "df2")} AS p_value, ssb / nullif(ssb + ssw, 0) AS eta2
FROM squares"""

ANOVA = f"WITH {_FOLD_SCORING_CTES}, {_ANOVA_OF_SCORES}"

FOLD_FILE_ANOVA = f"WITH {FOLD_FILES}, {_ANOVA_OF_SCORES}"

PAIRED_T_TESTS = f"""
WITH {_FOLD_SCORING_CTES}, {_SCORES_BY_METRIC_CTE},
differences AS (
    SELECT run_id, metric, x.classifier AS a, y.classifier AS b, x.score - y.score AS difference
    FROM samples x JOIN samples y USING (run_id, metric, fold) WHERE x.classifier < y.classifier
),
tested AS (
    SELECT run_id, metric, a, b, count(*)::INTEGER AS n_folds,
        if(abs(avg(difference)) < 1e-12, 0, avg(difference)) AS mean_diff,
        if(var_pop(difference) * n_folds < 1e-12, NULL, mean_diff / stddev_samp(difference) * sqrt(n_folds)) AS t
    FROM differences GROUP BY run_id, metric, a, b
)
SELECT *, {_f_tail("(t * t)", "1", "(n_folds - 1)")} AS p_value FROM tested"""

F1_ACROSS_FOLDS = f"""
WITH {_FOLD_SCORING_CTES}
SELECT run_id, classifier, label, count(*)::INTEGER AS n_folds, sum(support)::BIGINT AS support, avg(f1) AS mean_f1,
    min(f1) AS min_f1, max(f1) AS max_f1, 2 * sum(hits) / (sum(support) + sum(predicted)) AS pooled_f1
FROM tallies GROUP BY run_id, classifier, label"""

CONFUSION_CELLS = f"""
SELECT *, n / sum(n) OVER (PARTITION BY run_id, classifier, label) AS share,
    if(label = prediction, NULL, row_number() OVER (
        PARTITION BY run_id, classifier, label = prediction ORDER BY n DESC, label, prediction))::INTEGER AS error_rank
FROM (
    SELECT run_id, classifier, label, prediction, count(*) AS n FROM fold_predictions WHERE {HAS_LABEL_AND_PREDICTION} GROUP BY ALL
)"""

AGREEMENT = f"""
WITH answers AS (
    SELECT *, label = prediction AS is_right FROM fold_predictions WHERE {HAS_LABEL_AND_PREDICTION}
    QUALIFY row_number() OVER (PARTITION BY run_id, doc_id, label, classifier ORDER BY scored_at DESC, prediction) = 1
)
SELECT run_id, x.classifier AS a, y.classifier AS b,
    count(*) FILTER (x.is_right AND y.is_right) AS both_right,
    count(*) FILTER (x.is_right AND NOT y.is_right) AS only_a_right,
    count(*) FILTER (NOT x.is_right AND y.is_right) AS only_b_right,
    count(*) FILTER (NOT x.is_right AND NOT y.is_right) AS both_wrong,
    count(*) FILTER (x.prediction = y.prediction) AS n_same
FROM answers x JOIN answers y USING (run_id, doc_id, label) WHERE x.classifier < y.classifier GROUP BY ALL"""

MCNEMAR_TESTS = f"""
SELECT run_id, a, b, only_a_right, only_b_right, greatest(1e-9, least(1, 2 * list_sum(list_transform(
    range(least(only_a_right, only_b_right) + 1),
    lambda i: exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) - n * ln(2)))))) AS p_value
FROM (SELECT *, only_a_right + only_b_right AS n FROM ({AGREEMENT}))"""

MULTILABEL_SCORES = f"""
WITH used AS (
    SELECT *, list(label) OVER article AS labels,
        count(*) OVER (PARTITION BY run_id, classifier, doc_id, label) AS copies
    FROM fold_predictions WHERE {HAS_LABEL_AND_PREDICTION} WINDOW article AS (PARTITION BY run_id, classifier, doc_id)
),
per_article AS (
    SELECT run_id, classifier, doc_id, count(*) AS n, count(*) FILTER (label = prediction) AS n_own,
        count(*) FILTER (list_contains(labels, prediction)) AS n_any, max(copies) AS n_best
    FROM used GROUP BY ALL
)
SELECT run_id, classifier, sum(n)::BIGINT AS n_rows, count(*) AS n_articles, sum(n_own) / sum(n) AS accuracy,
    sum(n_any) / sum(n) AS any_label_accuracy, sum(n_best) / sum(n) AS best_possible
FROM per_article GROUP BY run_id, classifier"""

LABEL_NAMES = """
SELECT *, count(*) OVER (PARTITION BY run_id, label) + count(*) OVER (PARTITION BY run_id, category) > 2 AS ambiguous
FROM (
    SELECT run_id, label, category FROM holdout_predictions UNION SELECT run_id, label, category FROM fold_predictions
)
WHERE category IS NOT NULL AND NOT isnan(label)"""

ALL_PREDICTIONS = """
SELECT * EXCLUDE (scored_at) FROM fold_predictions
UNION ALL BY NAME
SELECT * EXCLUDE (scored_at) FROM holdout_predictions"""

IMPORTED_PREDICTIONS = f"WITH {RESULT_LINES} SELECT * FROM result_lines"

HOLDOUT_FILE_SCORES = f"""
WITH {RESULT_LINES}, {_build_scoring_ctes("(SELECT * FROM result_lines WHERE fold IS NULL)", "run_id, classifier")}
SELECT * EXCLUDE (n_rows) FROM classes JOIN scores USING (run_id, classifier)"""
