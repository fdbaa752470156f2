"""Test source targets against iterative budget redistribution, and positions against the curriculum schedule."""

from collections import Counter

import numpy as np
import pytest

from pigeonhole.llm.mixing import (
    cyclic_schedule,
    named_schedule,
    order_for_training,
    plan_curriculum,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def compute_expected_targets(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        remaining = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped
                else remaining * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_meets_targets(plan, weights, budget, max_epochs):
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in weights
    }
    for source, target in compute_expected_targets(
        sizes, weights, budget, max_epochs
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert all(
        row.taken == row.size * len(row.positions) <= max_epochs * row.size
        for row in plan
    )


def test_samples_each_source_according_to_its_schedule(spark):
    schedule = {"fading": [6, 0], "flat": [2], "late": [0, 0, 4, 0, 0, 2], None: [1]}
    rows = [
        (n, generate_text(n, 5 + n % 7), "en", [*schedule, "unlisted"][n % 5])
        for n in range(1500)
    ]
    plan = plan_curriculum(
        documents(spark, rows), named_schedule(schedule), budget=1.2, max_epochs=2
    ).collect()
    assert_meets_targets(
        plan, {"fading": 3, "flat": 2, "late": 1, None: 1, "unlisted": 0}, 1.2, 2
    )
    times = np.linspace(0, 1, 20_001)
    for source, weights in schedule.items():
        cumulative_weights = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(weights)), weights)
        )
        source_rows = [row for row in plan if row.source == source]
        for time, fraction in zip(
            times[::500], cumulative_weights[::500] / cumulative_weights[-1]
        ):
            sampled_size = sum(
                row.size
                for row in source_rows
                for position in row.positions
                if position <= time
            )
            assert sampled_size == pytest.approx(
                fraction * source_rows[0].target, abs=6.5
            )


@pytest.mark.parametrize("budget", [0.001, 1.5, 9])
def test_handles_edge_case_rows_and_column_name_collisions(spark, budget):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    plan_df = plan_curriculum(
        docs_df, cyclic_schedule([[7.5, 2.5], [2], [0, 2]]), budget, max_epochs=2
    )
    plan = plan_df.collect()
    expected_sizes = [
        (doc_id, len((text or "").split()))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(expected_sizes)
    assert_meets_targets(
        plan, {"Books": 5, "books": 2, "web": 1, "ébooks": 5, None: 2}, budget, 2
    )
    ordered = order_for_training(docs_df, plan_df).collect()
    assert [row.position for row in ordered] == sorted(
        position for row in plan for position in row.positions
    )
    assert sum(len(row.text.split()) for row in ordered) == sum(
        row.taken for row in plan
    )


def test_plan_is_deterministic_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, n % 9), "en", f"s{n % 4}") for n in range(200)]
    )
    first, second = (
        plan_curriculum(df, cyclic_schedule([[1, 3], [1]]))
        for df in (docs_df, docs_df.repartition(7))
    )
    assert sorted(first.collect()) == sorted(second.collect())


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = documents(spark, [])
    assert (
        order_for_training(
            empty_df, plan_curriculum(empty_df, cyclic_schedule([[1]]))
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="not negative"):
        plan_curriculum(
            documents(spark, [(1, "word")]), named_schedule({"web": [1, -1]})
        )
