"""Multinomial Naive Bayes on selected, min-max scaled features, for many fits and configurations at once.

With smoothing a and k features, the log likelihood of a feature given a label is ln((s + a) / (S + a k)),
where the *mass* s is the sum of the feature's scaled values over the label's rows and S is the sum of s
over all features. This equals ln(1 + s / a) + ln(a / (S + a k)). The first term is 0 when s is 0, and the
second, ``log_floor``, is the same for all features. The model therefore stays sparse, and one table of
masses can be reused for every smoothing value and feature count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, log1p

from pigeonhole.execution import run_concurrently, share, get_shuffle_partitions
from pigeonhole.functions.sparse import NUM_FEATURES, SparseRows
from pigeonhole.operators.configs import NaiveBayes
from pigeonhole.operators.scaling import CONSTANT_VALUE
from pigeonhole.operators.scoring import Scorer
from pigeonhole.operators.selection import SelectedFeatures, collect_selection
from pigeonhole.operators.training_set import TrainingSet

# Key layout within each fit: one key per feature in rank order, one for all constant features combined,
# then a log floor key and a log prior key per configuration.
_CONSTANTS_KEY = NUM_FEATURES
_FLOOR_KEY = NUM_FEATURES + 1
_PRIOR_KEY = NUM_FEATURES + 2
_KEYS_PER_FIT = 1 << 32


def fit(
    training: TrainingSet, selection: DataFrame, configs: Sequence[NaiveBayes]
) -> dict[str, DataFrame]:
    """Build the model tables from the training set's counts, without rescanning the vectors.

    ``masses`` is ``(held_out, label, feature, rank, mass)`` for non-constant features, and ``classes``
    is ``(label, held_out, n_rows, total_rows, total_labels)``. Neither depends on the smoothing.
    """
    # Safe to broadcast: the selection has a fixed number of rows per fit.
    varying_features = broadcast(
        selection.where("high > low").select(
            "held_out", "feature", "rank", "low", "high"
        )
    )
    value_counts = training.value_counts().join(
        varying_features, ["held_out", "feature"]
    )
    mass = expr("sum(n * ((weight - low) / (high - low))) AS mass")
    masses = value_counts.groupBy("held_out", "label", "feature", "rank").agg(mass)
    return {"masses": masses, "classes": training.with_totals(training.class_sizes())}


def parameters(
    tables: Mapping[str, DataFrame], configs: Sequence[NaiveBayes]
) -> DataFrame:
    """Return the dense model parameters: ``log_prior`` and ``log_likelihood`` for every label and selected feature."""
    classes = _class_terms(tables, configs).repartition(
        get_shuffle_partitions(tables["classes"].sparkSession), "label"
    )
    class_ranks = classes.withColumn("rank", expr("explode(sequence(1, num_features))"))
    class_features = class_ranks.join(
        broadcast(tables["selection"]), ["held_out", "rank"]
    )
    mass_sql = f"if(high = low, n_rows * {CONSTANT_VALUE}D, coalesce(mass, 0))"
    return class_features.join(
        tables["masses"], ["held_out", "label", "feature"], "left"
    ).selectExpr(
        "held_out",
        "config_no",
        "label",
        "feature",
        "log_prior",
        f"log_floor + log1p({mass_sql} / smoothing) AS log_likelihood",
    )


def scorer(
    tables: Mapping[str, DataFrame], configs: Sequence[NaiveBayes], fits: Sequence[int]
) -> Scorer:
    """Build a scorer that adds each label's log prior to the dot product of scaled values and log likelihoods."""
    spark = tables["masses"].sparkSession
    features_by_fit, n_masses, n_classes = run_concurrently(
        lambda: collect_selection(tables["selection"]),
        tables["masses"].count,
        tables["classes"].count,
        spark=spark,
    )
    broadcast_selection = share(spark, features_by_fit)
    feature_counts = [config.num_features for config in configs]

    def encode(held_out: int, rows: SparseRows) -> Iterator[SparseRows]:
        return _encode_features(
            rows,
            broadcast_selection.value[held_out],
            feature_counts,
            (held_out + 1) * _KEYS_PER_FIT,
        )

    smoothings = sorted({config.smoothing for config in configs})
    channels = [smoothings.index(config.smoothing) for config in configs]
    n_weights = n_masses + n_classes * (1 + 2 * len(configs))
    return Scorer(
        _compute_weights(tables, configs, smoothings),
        n_weights,
        channels,
        encode,
        in_logs=True,
    )


def _compute_weights(
    tables: Mapping[str, DataFrame],
    configs: Sequence[NaiveBayes],
    smoothings: Sequence[float],
) -> DataFrame:
    """Compute the weight for each key and label, with one column per smoothing value."""
    key_offset_sql = f"(held_out + 1) * {_KEYS_PER_FIT}"
    varying_masses = tables["masses"].selectExpr(
        f"{key_offset_sql} + rank - 1 AS key", "label", "mass"
    )
    constant_masses = tables["classes"].selectExpr(
        f"{key_offset_sql} + {_CONSTANTS_KEY}", "label", f"n_rows * {CONSTANT_VALUE}D"
    )
    weight_cols = [
        log1p(col("mass") / smoothing).alias(f"weight_{i}")
        for i, smoothing in enumerate(smoothings)
    ]
    terms = _class_terms(tables, configs).selectExpr(
        "*",
        f"stack(2, {_FLOOR_KEY}, log_floor, {_PRIOR_KEY}, log_prior) AS (term_key, term)",
    )
    config_weights = terms.selectExpr(
        f"{key_offset_sql} + term_key + 2 * config_no",
        "label",
        *["term"] * len(smoothings),
    )
    return (
        varying_masses.union(constant_masses)
        .select("key", "label", *weight_cols)
        .union(config_weights)
    )


def _encode_features(
    rows: SparseRows, kept: SelectedFeatures, counts: Sequence[int], key_offset: int
) -> Iterator[SparseRows]:
    """Yield the encoded rows for each feature count.

    Each row holds its scaled values, the sum over constant features, the sum over all features, and 1 for the prior.
    """
    rows, rank_idx = kept.restrict(rows)
    feature_range = (kept.high - kept.low)[rank_idx]
    # Clip at the training minimum, since a multinomial model can't accept negative values.
    shifted = np.maximum(rows.value - kept.low[rank_idx], 0)
    scaled = np.divide(
        shifted,
        feature_range,
        out=np.zeros_like(feature_range),
        where=feature_range > 0,
    )
    ranked = SparseRows(rows.n_rows, rows.row, rank_idx, scaled).where(scaled > 0)
    all_row_idx = np.arange(rows.n_rows)
    ones = np.ones(rows.n_rows)
    for config_no, num_features in enumerate(counts):
        selected = ranked.where(ranked.column < num_features)
        constant_sum = CONSTANT_VALUE * np.count_nonzero(
            kept.high[:num_features] == kept.low[:num_features]
        )
        row_sums = np.bincount(selected.row, selected.value, rows.n_rows) + constant_sum
        shared_keys = [
            _CONSTANTS_KEY,
            _FLOOR_KEY + 2 * config_no,
            _PRIOR_KEY + 2 * config_no,
        ]
        row = np.concatenate([selected.row, all_row_idx, all_row_idx, all_row_idx])
        key = (
            np.concatenate([selected.column, np.repeat(shared_keys, rows.n_rows)])
            + key_offset
        )
        value = np.concatenate([selected.value, constant_sum * ones, row_sums, ones])
        order = np.argsort(row, kind="stable")
        yield SparseRows(rows.n_rows, row[order], key[order], value[order])


def _class_terms(
    tables: Mapping[str, DataFrame], configs: Sequence[NaiveBayes]
) -> DataFrame:
    """Expand each row of ``classes`` per configuration, adding its settings, ``log_prior`` and ``log_floor``."""

    def sum_per_config(value_sql: str) -> Column:
        return array(
            *(
                expr(f"sum(if(rank <= {config.num_features}, {value_sql}, 0))")
                for config in configs
            )
        )

    mass_totals = (
        tables["masses"]
        .groupBy("held_out", "label")
        .agg(sum_per_config("mass").alias("varying_mass"))
    )
    constant_counts = (
        tables["selection"]
        .groupBy("held_out")
        .agg(sum_per_config("int(high = low)").alias("n_constant"))
    )
    settings_sql = ", ".join(
        f"{i}, {config.smoothing}D, {config.num_features}"
        for i, config in enumerate(configs)
    )
    total_mass_sql = f"coalesce(varying_mass[config_no], 0) + n_constant[config_no] * n_rows * {CONSTANT_VALUE}D"
    return (
        tables["classes"]
        .join(mass_totals, ["held_out", "label"], "left")
        .join(broadcast(constant_counts), "held_out")
        .selectExpr(
            "*",
            f"stack({len(configs)}, {settings_sql}) AS (config_no, smoothing, num_features)",
        )
        .selectExpr(
            "*",
            "ln((n_rows + smoothing) / (total_rows + smoothing * total_labels)) AS log_prior",
            f"ln(smoothing / ({total_mass_sql} + smoothing * num_features)) AS log_floor",
        )
    )
