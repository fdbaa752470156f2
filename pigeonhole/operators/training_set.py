"""Labelled vectors and their counts, aggregated once for all fits of a cross-validation.

A *fit* is identified by its held-out fold, in the ``held_out`` column; ``ALL_ROWS`` holds out none.
Chi-square tests, feature ranges and Naive Bayes are all derived from row counts per feature, value
and label. A single pass over the vectors computes these counts for every fit, with one column per
fit, so ten folds cost one scan and shuffle no more rows than one fold does.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pigeonhole.execution import run_concurrently, get_shuffle_partitions
from pigeonhole.functions.sparse import explode_vectors
from pigeonhole.operators.vectors import VECTOR_SCHEMA
from pigeonhole.sources.storage import materialize
from pigeonhole.sources.tables import require_columns

ALL_ROWS = -1


@dataclass(frozen=True)
class TrainingSet:
    """Training rows shared by several fits, with per-fit row and label totals and materialized counts."""

    rows: DataFrame
    fits: list[int]
    n_rows: dict[int, int]
    n_labels: dict[int, int]
    label_counts: DataFrame
    cell_counts: DataFrame

    @classmethod
    def count(cls, df: DataFrame, fits: Iterable[int] = (ALL_ROWS,)) -> TrainingSet:
        """Aggregate counts from valid vectors. A non-null ``fold`` is required only if a fit holds one out."""
        require_columns(df, VECTOR_SCHEMA, "the training rows")
        fits = list(fits)
        df = df.withColumn("fold", lit(0)) if fits == [ALL_ROWS] else df
        train_filters = {
            fit: "true" if fit == ALL_ROWS else f"fold != {fit}" for fit in fits
        }
        counts = [
            expr(f"count_if({train_filters[fit]}) AS {_count_column_name(fit)}")
            for fit in fits
        ]

        def count_labels() -> tuple[DataFrame, list]:
            counts_df = materialize(
                _unpivot_fit_counts(df.groupBy("label").agg(*counts), fits, "label")
            )
            return (
                counts_df,
                counts_df.groupBy("held_out").agg(F.sum("n"), F.count("*")).collect(),
            )

        def count_cells() -> DataFrame:
            return materialize(
                explode_vectors(df, "label", "fold")
                .groupBy("feature", "weight", "label")
                .agg(*counts)
            )

        (label_counts, totals), cell_counts = run_concurrently(
            count_labels, count_cells, spark=df.sparkSession
        )
        n_rows = dict.fromkeys(fits, 0)
        n_labels = dict.fromkeys(fits, 0)
        for fit, total_rows, total_labels in totals:
            n_rows[fit], n_labels[fit] = total_rows, total_labels
        return cls(df, fits, n_rows, n_labels, label_counts, cell_counts)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def only(self, fits: Iterable[int]) -> TrainingSet:
        """Return a view restricted to the given fits, reusing the existing counts."""
        return replace(self, fits=list(fits))

    def class_sizes(self) -> DataFrame:
        """Return ``(label, held_out, n_rows)`` for the labels that occur in each fit."""
        return self.label_counts.where(
            col("held_out").isin(self.fits)
        ).withColumnRenamed("n", "n_rows")

    def value_counts(self) -> DataFrame:
        """Return row counts per non-zero feature weight as ``(feature, weight, label, held_out, n)``."""
        return _unpivot_fit_counts(
            self.cell_counts, self.fits, "feature", "weight", "label"
        )

    def value_and_presence_counts(self) -> DataFrame:
        """Return ``value_counts`` plus, under weight 0, the number of rows in which each feature is non-zero."""
        count_cols = [_count_column_name(fit) for fit in self.fits]
        values_df = self.cell_counts.select("feature", "weight", "label", *count_cols)
        counts_df = values_df.union(
            values_df.groupBy("feature", lit(0.0), "label").sum(*count_cols)
        )
        if len(self.fits) > 1:
            # The next step sums over labels. Repartition before unpivoting to shuffle each row once, not once per fit.
            counts_df = counts_df.repartition(
                get_shuffle_partitions(self.spark), "feature", "weight"
            )
        return _unpivot_fit_counts(counts_df, self.fits, "feature", "weight", "label")

    def with_totals(self, df: DataFrame) -> DataFrame:
        """Add the ``total_rows`` and ``total_labels`` of each row's fit."""

        def lookup(totals: dict[int, int]) -> str:
            return f"map({', '.join(f'{fit}, {total}L' for fit, total in totals.items())})[held_out]"

        return df.selectExpr(
            "*",
            f"{lookup(self.n_rows)} AS total_rows",
            f"{lookup(self.n_labels)} AS total_labels",
        )


def _unpivot_fit_counts(counts_df: DataFrame, fits: list[int], *keys: str) -> DataFrame:
    """Unpivot the per-fit count columns into ``(*keys, held_out, n)`` rows, dropping zero counts."""
    stack_args = ", ".join(f"{fit}, {_count_column_name(fit)}" for fit in fits)
    return counts_df.selectExpr(
        *keys, f"stack({len(fits)}, {stack_args}) AS (held_out, n)"
    ).where("n > 0")


def _count_column_name(fit: int) -> str:
    return "n_of_all" if fit == ALL_ROWS else f"n_without_{fit}"
