"""Deterministic, bit-for-bit reproducible aggregates over doubles.

Floating-point sums depend on the order in which task results are merged; decimal sums don't. The
cast is expensive, so use these only for scores and other pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide


def deterministic_sum(value: Column) -> Column:
    """Return the sum, computed to 20 decimal places. The total must stay below 10^18."""
    return F.sum(value.cast("decimal(38, 20)")).cast("double")


def deterministic_mean(value: Column) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return try_divide(deterministic_sum(value), count(value))
