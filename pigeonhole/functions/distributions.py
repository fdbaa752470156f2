"""Upper-tail probabilities of the chi-square, F, Student's t and studentized range distributions, as columns.

Spark SQL has no built-in equivalents. These are vectorized UDFs intended for pre-aggregated rows.
They return null if any argument is null.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, struct
from pyspark.sql.types import DoubleType

_PRECISION = 1e-15
_TINY = 1e-300
# Practical upper bound on the range of a standard normal sample of any realistic size.
_MAX_NORMAL_RANGE = 16.0
_QUADRATURE_POINTS = 128


def chi_square_log_tail(statistic: Column, dof: Column) -> Column:
    """Return ln P(X > statistic), which stays finite where the p-value itself would underflow."""
    return _apply_as_pandas_udf(_log_upper_gamma, dof / 2, statistic / 2)


def f_tail(f: Column, df1: Column, df2: Column) -> Column:
    """Return P(F > f) with ``df1`` and ``df2`` degrees of freedom."""
    return _apply_as_pandas_udf(_f_tail, f, df1, df2)


def student_two_sided_tail(t: Column, dof: Column) -> Column:
    """Return P(|T| > |t|) with ``dof`` degrees of freedom."""
    return f_tail(t * t, lit(1), dof)


def studentized_range_tail(q: Column, groups: Column, dof: Column) -> Column:
    """Return P(Q > q) for the range of ``groups`` means whose variance estimate has ``dof`` degrees of freedom."""
    return _apply_as_pandas_udf(_studentized_range_tail, q, groups, dof)


def _apply_as_pandas_udf(
    function: Callable[..., np.ndarray], *arguments: Column
) -> Column:
    def compute_tail(pdf: pd.DataFrame) -> pd.Series:
        non_null = pdf.dropna()
        return pd.Series(
            function(*non_null.to_numpy(float).T), index=non_null.index
        ).reindex(pdf.index)

    args_struct = struct(
        *(column.cast("double").alias(f"x{i}") for i, column in enumerate(arguments))
    )
    return pandas_udf(compute_tail, DoubleType())(args_struct)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(x, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse]


def _continued_fraction(
    b0: np.ndarray, get_terms: Callable[[int, np.ndarray], tuple]
) -> np.ndarray:
    """Evaluate b0 + a1/(b1 + a2/(b2 + ...)) by Lentz's method; ``get_terms(i, rows)`` returns a_i and b_i."""
    value = b0.copy()
    rows = np.arange(len(b0))
    c = b0
    d = np.zeros_like(b0)
    for step in itertools.count(1):
        if not len(rows):
            break
        a, b = get_terms(step, rows)
        d = 1 / (b + a * d + _TINY)
        c = b + a / c + _TINY
        value[rows] *= c * d
        unconverged = np.abs(c * d - 1) > _PRECISION
        rows = rows[unconverged]
        c = c[unconverged]
        d = d[unconverged]
    return value


def _log_upper_gamma(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute ln Q(a, x), using the continued fraction that converges quickly on each side of the mean."""
    result = np.zeros_like(x)
    use_upper = (a > 0) & (x >= a + 1)
    use_lower = (a > 0) & (x > 0) & ~use_upper
    result[use_upper] = _log_far_gamma_tail(a[use_upper], x[use_upper])
    result[use_lower] = np.log1p(-_lower_gamma(a[use_lower], x[use_lower]))
    return result


def _log_far_gamma_tail(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    b0 = x + 1 - a
    fraction = _continued_fraction(
        b0, lambda i, rows: (i * (a[rows] - i), b0[rows] + 2 * i)
    )
    return a * np.log(x) - x - _log_gamma(a) - np.log(fraction)


def _lower_gamma(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    def get_terms(i: int, rows: np.ndarray) -> tuple:
        factor = -(a[rows] + i // 2) if i % 2 else i // 2
        return factor * x[rows], a[rows] + i

    return np.exp(a * np.log(x) - x - _log_gamma(a)) / _continued_fraction(a, get_terms)


def _f_tail(f: np.ndarray, df1: np.ndarray, df2: np.ndarray) -> np.ndarray:
    """Evaluate the regularized incomplete beta function, using its symmetry relation where that converges faster."""
    x, complement = df2 / (df2 + df1 * f), df1 * f / (df2 + df1 * f)
    use_symmetry = x > (df2 + 2) / (df1 + df2 + 4)
    a, b, x, complement = np.where(
        use_symmetry,
        [df1 / 2, df2 / 2, complement, x],
        [df2 / 2, df1 / 2, x, complement],
    )

    def get_terms(i: int, rows: np.ndarray) -> tuple:
        m, p, q = i // 2, a[rows], b[rows]
        factor = -(p + m) * (p + q + m) if i % 2 else m * (q - m)
        return factor * x[rows] / ((p + i - 1) * (p + i)), 1.0

    with np.errstate(divide="ignore"):
        log_prefactor = (
            a * np.log(x)
            + b * np.log(complement)
            + _log_gamma(a + b)
            - _log_gamma(a)
            - _log_gamma(b)
        )
    incomplete_beta = np.exp(log_prefactor) / (
        a * _continued_fraction(np.ones_like(x), get_terms)
    )
    return np.where(use_symmetry, 1 - incomplete_beta, incomplete_beta)


def _normal_range_tail(width: np.ndarray, groups: float) -> np.ndarray:
    """Return P(max - min > width) for ``groups`` standard normal draws."""
    erf = np.vectorize(math.erf)
    sample_max, step = np.linspace(-9, 9, 181, retstep=True)
    density = np.exp(-(sample_max**2) / 2) / math.sqrt(2 * math.pi)
    interval_prob = (
        erf(sample_max / math.sqrt(2))
        - erf((sample_max - width[:, None]) / math.sqrt(2))
    ) / 2
    return 1 - groups * step * (density * interval_prob ** (groups - 1)).sum(axis=1)


def _studentized_range_tail(
    q: np.ndarray, groups: np.ndarray, dof: np.ndarray
) -> np.ndarray:
    """Integrate the normal range's tail probability over the distribution of the estimated standard deviation."""
    nodes, node_weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
    high = np.minimum(1 + 8 / np.sqrt(dof), _MAX_NORMAL_RANGE / np.maximum(q, _TINY))
    low = np.clip(1 - 6 / np.sqrt(dof), 0, high)
    stddev = low + (high - low) * (nodes[:, None] + 1) / 2
    log_scale = math.log(2) + dof / 2 * np.log(dof / 2) - _log_gamma(dof / 2)
    integrand = np.exp(log_scale + (dof - 1) * np.log(stddev) - dof * stddev**2 / 2)
    for n_groups in np.unique(groups):
        range_tail = np.polynomial.Chebyshev.interpolate(
            _normal_range_tail, _QUADRATURE_POINTS, [0, _MAX_NORMAL_RANGE], (n_groups,)
        )
        mask = groups == n_groups
        integrand[:, mask] *= range_tail(q[mask] * stddev[:, mask])
    return np.clip(
        (node_weights[:, None] * integrand).sum(axis=0) * (high - low) / 2, 0, 1
    )
