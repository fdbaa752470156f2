"""Test tail probabilities against closed-form expressions and textbook values."""

import math

import pytest
from pyspark.sql.functions import col

from pigeonhole.functions import distributions
from tests import brute_force
from tests.support import create_df


def evaluate_tail(spark, tail_fn, cases):
    columns = "xyz"[: len(cases[0])]
    df = create_df(spark, cases, ", ".join(f"{column} double" for column in columns))
    return [row[0] for row in df.select(tail_fn(*map(col, columns))).collect()]


def test_chi_square_log_tail_is_accurate_when_probability_underflows(spark):
    cases = [
        (dof * ratio, dof)
        for dof in (1, 2, 7, 88, 4001, 60000)
        for ratio in (0, 0.01, 0.9, 1, 1.01, 3, 5000)
    ]
    expected = [brute_force.chi_square_log_tail(*case) for case in cases]
    assert evaluate_tail(
        spark, distributions.chi_square_log_tail, cases
    ) == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_f_tail_with_two_degrees_of_freedom_matches_closed_form(spark):
    cases = [(f, 2, df2) for f in (0, 1e-9, 0.5, 19, 1e6) for df2 in (1, 6, 27, 10000)]
    expected = [(1 + 2 * f / df2) ** (-df2 / 2) for f, _, df2 in cases]
    assert evaluate_tail(spark, distributions.f_tail, cases) == pytest.approx(
        expected, rel=1e-9
    )


def test_student_two_sided_tail_matches_known_values(spark):
    actual = evaluate_tail(
        spark,
        distributions.student_two_sided_tail,
        [(-3, 1), (2.262157, 9), (0, 5), (None, 5)],
    )
    assert actual == pytest.approx(
        [1 - 2 * math.atan(3) / math.pi, 0.05, 1, None], abs=1e-7
    )


def test_studentized_range_at_textbook_critical_values(spark):
    critical_values = [
        (4.339, 3, 6),
        (3.877, 3, 10),
        (26.98, 3, 1),
        (4.232, 5, 20),
        (5.126, 20, 120),
    ]
    assert evaluate_tail(
        spark, distributions.studentized_range_tail, critical_values
    ) == pytest.approx([0.05] * 5, abs=1e-4)


def test_studentized_range_with_two_groups_matches_student_t(spark):
    cases = [(t, dof) for t in (0, 0.1, 2, 8, 3000) for dof in (1, 2, 18, 100000)]
    actual = evaluate_tail(
        spark,
        distributions.studentized_range_tail,
        [(t * math.sqrt(2), 2, dof) for t, dof in cases],
    )
    assert actual == pytest.approx(
        evaluate_tail(spark, distributions.student_two_sided_tail, cases), abs=1e-9
    )
