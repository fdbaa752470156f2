"""DuckDB reference queries for the grid search log jobs."""

_LATEST_SCORED_ATTEMPTS = """
attempts AS (
    SELECT * FROM tuning_trials WHERE isfinite(metric)
    QUALIFY row_number() OVER (
        PARTITION BY search_id, classifier, metric_name, config_no, fold ORDER BY finished_at DESC, trial_id DESC) = 1
)"""

BEST_CONFIGS = f"""
WITH {_LATEST_SCORED_ATTEMPTS},
competing AS (
    SELECT search_id, classifier, metric_name, config_no, avg(metric) AS mean_metric, count(*)::INTEGER AS n_folds,
        if(metric_name = 'accuracy', mean_metric, -mean_metric) AS merit
    FROM attempts WHERE metric_name IN ('accuracy', 'log_loss')
    GROUP BY search_id, classifier, metric_name, config_no
    QUALIFY n_folds = max(n_folds) OVER (PARTITION BY search_id, classifier, metric_name)
),
tied AS (
    SELECT *, (count(*) OVER rivals)::INTEGER AS n_competing FROM competing
    WINDOW rivals AS (PARTITION BY search_id, classifier, metric_name)
    QUALIFY max(merit) OVER rivals - merit <= 1e-9
)
SELECT * EXCLUDE (merit) FROM tied
QUALIFY row_number() OVER (PARTITION BY search_id, classifier, metric_name ORDER BY config_no) = 1"""

SCORES_BY_SETTING = rf"""
WITH {_LATEST_SCORED_ATTEMPTS},
numbers AS (
    SELECT *, unnest(['num_features', 'smoothing', 'max_depth', 'max_bins', 'num_trees']) AS parameter,
        unnest([num_features, smoothing, max_depth, max_bins, num_trees]) AS number
    FROM attempts
),
settings AS (
    SELECT *, regexp_replace(number::VARCHAR::DECIMAL(38, 20)::VARCHAR, '\.?0+$', '') AS setting
    FROM numbers WHERE isfinite(number)
    UNION ALL BY NAME
    SELECT *, 'impurity' AS parameter, impurity AS setting FROM attempts WHERE impurity IS NOT NULL
)
SELECT classifier, metric_name, parameter, setting, count(*) AS n_trials, count(DISTINCT search_id) AS n_searches,
    avg(metric) AS mean_metric, min(metric) AS min_metric, max(metric) AS max_metric
FROM settings GROUP BY classifier, metric_name, parameter, setting"""

PENDING_TRIALS = """
WITH plans (classifier, n_configs, n_folds) AS (VALUES ('NB', 9, 10), ('DT', 27, 10), ('RF', 54, 3)),
configs AS (
    SELECT *, unnest(range(n_configs))::INTEGER AS config_no
    FROM (SELECT DISTINCT search_id, classifier FROM tuning_trials) JOIN plans USING (classifier)
),
planned AS (SELECT search_id, classifier, config_no, unnest(range(n_folds))::INTEGER AS fold FROM configs)
SELECT search_id, classifier, config_no, fold, count(DISTINCT trial_id) AS n_attempts
FROM planned LEFT JOIN tuning_trials USING (search_id, classifier, config_no, fold)
GROUP BY search_id, classifier, config_no, fold HAVING count(*) FILTER (isfinite(metric)) = 0"""
