"""Cross-validation folds as a column, so that they don't depend on row order or partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    count_if,
    isnull,
    lit,
    md5,
    posexplode,
    substring,
)

# Default seed for folds, forests and resampling. Results are comparable only under the same seed.
DEFAULT_SEED = 58913


@dataclass(frozen=True)
class Folds:
    """``count`` folds numbered from 0. Rows get their fold from ``assign`` or from an existing ``fold`` column."""

    count: int = 10
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError(
                f"Cross-validation needs at least 2 folds, not {self.count}."
            )

    @property
    def numbers(self) -> range:
        return range(self.count)

    def assign(self, rows: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add a ``fold`` by hashing only the seed and key, so duplicates of an article share a fold.

        The hash is MD5, so any other SQL engine can reproduce the same folds.
        """
        digest = md5(concat(lit(f"{self.seed}:"), col(key).cast("string")))
        hash_value = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
        return rows.withColumn("fold", (hash_value % self.count).cast("int"))

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``fold`` is in range."""
        return rows.where(self._in_range())

    def strays(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a null or out-of-range ``fold``, which are excluded from training and validation."""
        return rows.where(isnull("fold") | ~self._in_range())

    def sets(self, rows: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
        """Return a ``(training, validation)`` pair for each fold, without the fold column."""
        valid_rows = self.members(rows)
        fold = col("fold")
        return [
            (
                valid_rows.where(fold != i).drop("fold"),
                valid_rows.where(fold == i).drop("fold"),
            )
            for i in self.numbers
        ]

    def set_sizes(self, rows: DataFrame) -> DataFrame:
        """Return ``(fold, label, n_validation, n_training)`` for every fold and label, including empty folds."""
        fold_counts = array(*(count_if(col("fold") == i) for i in self.numbers))
        per_label = (
            self.members(rows)
            .groupBy("label")
            .agg(fold_counts.alias("in_fold"), F.count("*").alias("n"))
        )
        per_fold = per_label.select(
            "label", "n", posexplode("in_fold").alias("fold", "n_validation")
        )
        return per_fold.selectExpr(
            "fold", "label", "n_validation", "n - n_validation AS n_training"
        )

    def _in_range(self) -> Column:
        return col("fold").between(0, self.count - 1)
