"""Jobs that analyze the trial log of previous grid searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pigeonhole.operators import trials
from pigeonhole.sources.tables import read_table


def best_config_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each logged search's best configuration by highest or lowest mean score, depending on the metric.

    Only the latest scored attempt per fold is used. Configurations with fewer scored folds than others in
    the search are excluded.
    """
    return trials.select_best_configs(read_table(spark, data_dir, "tuning_trials"))


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scores for each hyperparameter value across all logged searches.

    Values are returned as strings. The latest scored attempt of every fold is weighted equally.
    """
    return trials.summarize_scores_by_setting(
        read_table(spark, data_dir, "tuning_trials")
    )


def unfinished_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the configurations and folds that interrupted or failed searches have not yet scored.

    Expected trials come from the classifier's default grid. ``n_attempts`` is 0 for trials that never ran.
    """
    return trials.find_pending_trials(read_table(spark, data_dir, "tuning_trials"))
