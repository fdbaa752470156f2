"""Queries over the grid search trial log, which may contain failed, retried or duplicate attempts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, when

from pigeonhole.execution import max_row_per_key
from pigeonhole.functions.text import format_decimal
from pigeonhole.operators.configs import PARAM_GRIDS, Grid

LARGER_IS_BETTER = {"accuracy": True, "log_loss": False}
NUMERIC_PARAMETERS = ("num_features", "smoothing", "max_depth", "max_bins", "num_trees")
# Mean scores within this tolerance of the best count as ties, which are broken by lowest config_no.
TIE_TOLERANCE = 1e-9
_SEARCH_KEYS = ("search_id", "classifier", "metric_name")


def _is_finite(col_name: str) -> str:
    return f"abs({col_name}) < double('inf')"


def get_latest_scored_attempts(trials: DataFrame) -> DataFrame:
    """Return the latest attempt with a finite score for each search, configuration and fold."""
    scored = trials.where(_is_finite("metric"))
    return max_row_per_key(
        scored, [*_SEARCH_KEYS, "config_no", "fold"], ["finished_at", "trial_id"]
    )


def select_best_configs(trials: DataFrame) -> DataFrame:
    """Select each search's configuration with the best mean score, among those scored on the most folds."""
    supported = trials.where(col("metric_name").isin(*LARGER_IS_BETTER))
    attempts = get_latest_scored_attempts(
        supported.select(
            *_SEARCH_KEYS, "config_no", "fold", "metric", "finished_at", "trial_id"
        )
    )
    configs = attempts.groupBy(*_SEARCH_KEYS, "config_no").agg(
        expr("avg(metric) AS mean_metric"), expr("int(count(*)) AS n_folds")
    )
    search_window = Window.partitionBy(*_SEARCH_KEYS)
    is_maximized = col("metric_name").isin(
        [name for name, maximize in LARGER_IS_BETTER.items() if maximize]
    )
    signed_score = when(is_maximized, col("mean_metric")).otherwise(-col("mean_metric"))
    candidates = configs.withColumn(
        "most_folds", F.max("n_folds").over(search_window)
    ).where("n_folds = most_folds")
    flagged = candidates.withColumn(
        "ties", F.max(signed_score).over(search_window) - signed_score <= TIE_TOLERANCE
    )
    best_configs = flagged.groupBy(*_SEARCH_KEYS).agg(
        expr(
            "min(struct(config_no, mean_metric, n_folds)) FILTER (WHERE ties) AS best"
        ),
        expr("int(count(*)) AS n_competing"),
    )
    return best_configs.select(*_SEARCH_KEYS, "best.*", "n_competing")


def summarize_scores_by_setting(trials: DataFrame) -> DataFrame:
    """Aggregate trial counts, search counts and score statistics by classifier, metric, parameter and setting."""
    numeric_cols = [
        when(expr(_is_finite(name)), format_decimal(col(name))).alias(name)
        for name in NUMERIC_PARAMETERS
    ]
    formatted = get_latest_scored_attempts(trials).select(
        *_SEARCH_KEYS, "metric", *numeric_cols, "impurity"
    )
    settings = formatted.unpivot(
        [*_SEARCH_KEYS, "metric"],
        [*NUMERIC_PARAMETERS, "impurity"],
        "parameter",
        "setting",
    )
    return (
        settings.where("setting IS NOT NULL")
        .groupBy("classifier", "metric_name", "parameter", "setting")
        .agg(
            count("*").alias("n_trials"),
            count_distinct("search_id").alias("n_searches"),
            avg("metric").alias("mean_metric"),
            F.min("metric").alias("min_metric"),
            F.max("metric").alias("max_metric"),
        )
    )


def find_pending_trials(
    trials: DataFrame, grids: Mapping[str, Grid] = PARAM_GRIDS
) -> DataFrame:
    """Return the unscored (configuration, fold) pairs in each search's grid, with their attempt counts."""
    plan_entries = ", ".join(
        f"'{name}', array({len(grid.configs)}, {grid.folds.count})"
        for name, grid in grids.items()
    )
    searches = trials.select("search_id", "classifier").distinct()
    planned = (
        searches.selectExpr(
            "*", f"try_element_at(map({plan_entries}), classifier) AS plan"
        )
        .selectExpr("*", "explode(sequence(0, plan[0] - 1)) AS config_no")
        .selectExpr(
            "search_id",
            "classifier",
            "config_no",
            "explode(sequence(0, plan[1] - 1)) AS fold",
        )
    )
    logged = trials.groupBy(*planned.columns).agg(
        count_distinct("trial_id").alias("n_attempts"),
        expr(f"bool_or({_is_finite('metric')}) AS done"),
    )
    return (
        planned.join(logged, planned.columns, "left")
        .where("done IS NOT TRUE")
        .drop("done")
        .fillna(0, "n_attempts")
    )
