"""Column expressions over embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    forall,
    hypot,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Returns null if the vector is not finite."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the inner product of two vectors of equal length."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale a finite vector to unit L2 norm, as doubles. The components of a zero vector become null."""
    return aggregate(
        vector,
        lit(0.0),
        lambda acc, x: hypot(acc, x),
        lambda norm: _divide_vector(vector, norm),
    )


def _divide_vector(vector: Column | str, divisor: Column) -> Column:
    return transform(vector, lambda x: try_divide(x.cast("double"), divisor))
