"""Chi-square feature selection from sparse counts.

Each distinct value of a feature, including zero, is a separate category, as in Spark ML's
``ChiSqSelector``. Unlike that selector, this one never scans the zeros, supports any number of
values and labels, and ranks by log p-value to avoid ties caused by underflow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit, row_number

from pigeonhole.execution import skew_aware_join
from pigeonhole.functions.distributions import chi_square_log_tail
from pigeonhole.functions.sparse import NUM_FEATURES, SparseRows
from pigeonhole.operators.training_set import TrainingSet
from pigeonhole.sources.storage import materialize


def chi_square_tests(training: TrainingSet, include_first: int = 0) -> DataFrame:
    """Test features for independence from the label, in every fit.

    A feature is tested if it is non-zero in any row of the fit or its index is below ``include_first``.
    Returns ``(held_out, feature, statistic, dof, log_p)`` plus summary statistics from the same
    aggregation: the minimum (``low``), the smallest positive value (``least``), the maximum
    (``high``) and the number of distinct values (``n_values``).
    """
    per_value = (
        skew_aware_join(
            training.value_and_presence_counts(),
            training.class_sizes(),
            ["held_out", "label"],
        )
        .groupBy("feature", "weight", "held_out")
        .agg(expr("sum(n) AS n"), expr("sum(n / n_rows * n) AS squares"))
    )
    padding_features = training.spark.range(0, include_first, 1, 1).select(
        col("id").cast("int").alias("feature"),
        explode(lit(training.fits)).alias("held_out"),
    )
    per_feature = (
        per_value.unionByName(padding_features, allowMissingColumns=True)
        .groupBy("held_out", "feature")
        .agg(
            expr("sum(if(weight = 0, n, 0)) AS n_present"),
            expr("sum(if(weight = 0, squares, 0)) AS present_squares"),
            expr("sum(if(weight > 0, squares / n, 0)) AS ratios"),
            expr("count_if(weight > 0) AS n_weights"),
            expr("coalesce(min(nullif(weight, 0)), 0) AS least"),
            expr("coalesce(max(weight), 0) AS high"),
        )
    )
    # Pearson's statistic is total_rows * (sum(observed^2 / (value total * label total)) - 1). Non-zero
    # values contribute `ratios` to that sum, and zeros, if any, contribute 1 + `zero_term_sql`.
    zero_term_sql = (
        "coalesce(try_divide(present_squares - n_present, total_rows - n_present), -1)"
    )
    test_results = training.with_totals(per_feature).selectExpr(
        "held_out",
        "feature",
        "n_weights + int(n_present < total_rows) AS n_values",
        "if(n_values < 2, 0, (n_values - 1) * (total_labels - 1)) AS dof",
        f"if(dof = 0, 0, total_rows * greatest(0, ratios + {zero_term_sql})) AS statistic",
        "if(n_present < total_rows, 0, least) AS low",
        "least",
        "high",
    )
    return test_results.withColumn(
        "log_p", chi_square_log_tail(col("statistic"), col("dof"))
    )


def select_features(training: TrainingSet, num_features: int) -> DataFrame:
    """Materialize each fit's top ``num_features`` features as ``(held_out, feature, rank, low, least, high, n_values)``.

    Features are ranked by ascending ln(p), rounded to 6 decimals so that floating-point error can't
    reorder ties, then by index. Constant or unused features have no degrees of freedom and rank last.
    A smaller selection is always a prefix of a larger one.
    """
    if not 1 <= num_features <= NUM_FEATURES:
        raise ValueError(
            f"Between 1 and {NUM_FEATURES} features can be selected, not {num_features}."
        )
    # If too few features are testable, pad the selection from the first `num_features` indices.
    test_results = chi_square_tests(training, include_first=num_features)
    sort_key = expr("if(dof > 0, bigint(rint(log_p * 1e6)), NULL)")
    rank = row_number().over(
        Window.partitionBy("held_out").orderBy(sort_key.asc_nulls_last(), "feature")
    )
    ranked = test_results.select(
        "held_out", "feature", rank.alias("rank"), "low", "least", "high", "n_values"
    )
    return materialize(ranked.where(col("rank") <= num_features))


def with_positions(selection: DataFrame) -> DataFrame:
    """Add ``position``, each selected feature's index in the vectors returned by ``slice_vectors``."""
    return selection.withColumn(
        "position",
        row_number().over(Window.partitionBy("held_out").orderBy("feature")) - 1,
    )


@dataclass(frozen=True)
class SelectedFeatures:
    """One fit's selected features as arrays in rank order, for use on executors."""

    feature: np.ndarray
    low: np.ndarray
    least: np.ndarray
    high: np.ndarray

    def places(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's zero-based rank, or -1 if it isn't selected."""
        rank_lookup = np.full(NUM_FEATURES, -1, np.int32)
        rank_lookup[self.feature] = np.arange(len(self.feature))
        return rank_lookup[features]

    def restrict(self, rows: SparseRows) -> tuple[SparseRows, np.ndarray]:
        """Return the entries of selected features and the zero-based feature rank of each entry."""
        rank_idx = self.places(rows.column)
        return rows.where(rank_idx >= 0), rank_idx[rank_idx >= 0]


def collect_selection(selection: DataFrame) -> dict[int, SelectedFeatures]:
    """Collect each fit's selected features to the driver. Their count is configured and doesn't grow with the data."""
    columns = ["feature", "low", "least", "high"]
    ranked = (
        selection.select("held_out", "rank", *columns)
        .toArrow()
        .to_pandas()
        .sort_values("rank")
    )
    return {
        int(fit): SelectedFeatures(*(group[name].to_numpy() for name in columns))
        for fit, group in ranked.groupby("held_out")
    }


def slice_vectors(vectors: DataFrame, selected: SelectedFeatures) -> DataFrame:
    """Keep only the selected features in each vector, reindexed from 0 in ascending order."""

    def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = np.argsort(np.argsort(selected.feature)).astype(np.int32)
        for batch in batches:
            rows, rank_idx = selected.restrict(SparseRows.of(batch))
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["indices"], columns["weights"] = rows.lists(
                position[rank_idx], rows.value
            )
            yield pa.record_batch(columns, schema=batch.schema)

    return vectors.mapInArrow(slice_batches, vectors.schema)
