"""Validate externally supplied labelled sparse vectors before fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pigeonhole.functions.sparse import NUM_FEATURES
from pigeonhole.sources.tables import require_columns

VECTOR_SCHEMA = "label double, indices array<int>, weights array<double>"
FITTING_COLUMNS = ("row_id", "split", "fold", "label", "indices", "weights")

# Spark sorts NaN above infinity, so a comparison with infinity catches both.
_STATUS_SQL = f"""
    CASE
        WHEN label IS NULL OR label < 0 OR label >= double('inf') OR label != rint(label) THEN 'bad_label'
        WHEN indices IS NULL OR weights IS NULL THEN 'no_vector'
        WHEN size(indices) != size(weights)
            OR exists(indices, index -> index IS NULL) OR exists(weights, weight -> weight IS NULL) THEN 'ragged'
        WHEN array_min(indices) < 0 OR array_max(indices) >= {NUM_FEATURES}
            OR indices != sort_array(array_distinct(indices)) THEN 'bad_index'
        WHEN array_min(weights) < 0 OR array_max(weights) >= double('inf') THEN 'bad_weight'
        ELSE 'ok'
    END"""


def with_validation_status(vectors: DataFrame) -> DataFrame:
    """Add a ``status`` column holding ``ok`` or the row's first validation error."""
    require_columns(vectors, VECTOR_SCHEMA, "the labelled vectors")
    return vectors.withColumn("status", expr(_STATUS_SQL))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid rows, with only the columns needed for fitting."""
    return (
        with_validation_status(vectors).where("status = 'ok'").select(*FITTING_COLUMNS)
    )
