"""Shared output logic for writing valid rows and quarantining rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pigeonhole.execution import run_concurrently
from pigeonhole.sources.storage import write_table


def write_with_quarantine(
    valid_df: DataFrame,
    rejected_df: DataFrame,
    folder: str,
    table_name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write valid rows to ``table_name`` and rejected rows to ``quarantine``, and return the written valid rows."""
    written_df, _ = run_concurrently(
        lambda: write_table(valid_df, f"{folder}/{table_name}", partition_by),
        lambda: write_table(rejected_df, f"{folder}/quarantine"),
        spark=valid_df.sparkSession,
    )
    return written_df
