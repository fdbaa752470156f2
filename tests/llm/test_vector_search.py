"""Test quantized vector search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from pigeonhole.llm.vector_search import QuantizationGrid, VectorIndex
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows, create_df


def top_by_brute_force(queries, rows, k):
    def filter_valid(candidates):
        non_null = [
            (i, vector)
            for i, vector in candidates
            if None not in [i, vector] and None not in vector
        ]
        return [
            (i, vector) for i, vector in non_null if all(map(math.isfinite, vector))
        ]

    for query_id, query in filter_valid(queries):
        scored = [
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in filter_valid(rows)
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}


@pytest.mark.parametrize("bits, block_rows", [(8, None), (3, 40), (1, 9)])
def test_search_with_ties_matches_brute_force_across_bit_widths_and_block_sizes(
    spark, bits, block_rows
):
    vectors = np.random.default_rng(bits).integers(-4, 5, (200, 6)).tolist()
    rows = list(enumerate([*vectors, *[vectors[0]] * 100]))
    vectors_df = create_df(spark, rows, "vec_id bigint, embedding array<bigint>")
    actual_df = VectorIndex.build(vectors_df, bits).search(
        vectors_df.where("vec_id % 10 = 0"), 7, block_rows=block_rows
    )
    assert actual_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(actual_df, list(top_by_brute_force(rows[::10], rows, 7)))


def test_handles_edge_cases_column_name_collisions_and_empty_inputs(spark):
    vectors = [
        [1.5, -2.0],
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf],
        [3.0],
        [1.0, 2.0, 9e99],
    ]
    rows = [*enumerate(vectors), (0, [1.5, -2.0]), (7, [0.25, 4.0]), (None, [9.0, 9.0])]
    vectors_df = with_clashing_columns(
        create_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    index = VectorIndex.build(vectors_df)
    empty_df = vectors_df.limit(0)
    assert_rows(index.search(vectors_df, 20), list(top_by_brute_force(rows, rows, 20)))
    assert (
        index.search(vectors_df.where("vec_id = 8"), 1, skip_own_id=False)
        .first()
        .vec_id
        == 8
    )
    assert (
        index.search(empty_df, 3).collect()
        == VectorIndex.build(empty_df).search(vectors_df, 3).collect()
        == []
    )


def test_quantization_error_bounds_hold_and_prune_most_candidates():
    vectors = np.random.default_rng(0).standard_normal((5000, 64))
    grid = QuantizationGrid(vectors.min(axis=0), np.ptp(vectors, axis=0) / 256, 256)
    queries = vectors[:20]
    approx_scores = queries @ grid.centres(grid.cells(vectors)).T
    error_bounds = grid.slack(queries)[:, None]
    exact_scores = queries @ vectors.T
    assert (np.abs(approx_scores - exact_scores) <= error_bounds).all()
    assert (
        approx_scores + error_bounds >= np.sort(exact_scores)[:, -20:-19]
    ).mean() < 0.01
