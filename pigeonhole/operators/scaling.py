"""Ranges, quantiles and sparsity-preserving min-max scaling for sparse features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    posexplode,
    when,
)

from pigeonhole.functions.sparse import explode_vectors

# Scaled value of a feature that is constant in the training data.
CONSTANT_VALUE = 0.5


def compute_feature_ranges(training: DataFrame) -> DataFrame:
    """Return ``(feature, low, high)`` for each feature with a non-zero value. Ranges include implicit zeros."""
    nonzero_stats = (
        explode_vectors(training)
        .groupBy("feature")
        .agg(
            count("*").alias("n_present"),
            F.min("weight").alias("least"),
            F.max("weight").alias("high"),
        )
    )
    in_every_row = col("n_present") == training.agg(count("*")).scalar()
    return nonzero_stats.select(
        "feature", when(in_every_row, col("least")).otherwise(0.0).alias("low"), "high"
    )


def min_max_scale_entries(
    vectors: DataFrame, ranges: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``(*keep_cols, feature, scaled)`` for each non-zero scaled value. Values are not clipped.

    An absent feature scales to 0 unless it is present in every training row, so only those features are filled in.
    """
    always_present = ranges.where("low > 0").agg(collect_list("feature")).scalar()
    filled = vectors.withColumn("indices", array_union("indices", always_present))
    entries = filled.select(
        *keep_cols, inline(arrays_zip("indices", "weights")).alias("feature", "weight")
    )
    scaled = expr(
        f"coalesce(try_divide(coalesce(weight, 0) - low, high - low), {CONSTANT_VALUE}) AS scaled"
    )
    # Safe to broadcast: there is at most one range per hash bucket.
    return (
        entries.join(broadcast(ranges), "feature")
        .select(*keep_cols, "feature", scaled)
        .where("scaled != 0")
    )


def quantile_edges(vectors: DataFrame, bins: int, accuracy: int = 1000) -> DataFrame:
    """Return ``(feature, edge_no, n_values, edge)`` for each feature with at least ``bins`` non-zero weights.

    Each edge is an observed weight, with a rank error of at most ``n_values / accuracy``. The quantile
    sketches are built map-side, so little data is shuffled even for a feature present in every row.
    """
    quantiles = ", ".join(f"{edge_no} / {bins}" for edge_no in range(1, bins))
    feature_quantiles = (
        explode_vectors(vectors)
        .groupBy("feature")
        .agg(
            count("*").alias("n_values"),
            expr(f"percentile_approx(weight, array({quantiles}), {accuracy}) AS edges"),
        )
    )
    edges = feature_quantiles.where(col("n_values") >= bins).select(
        "*", posexplode("edges").alias("place", "edge")
    )
    return edges.selectExpr("feature", "place + 1 AS edge_no", "n_values", "edge")
