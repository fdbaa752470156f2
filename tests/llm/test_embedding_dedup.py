"""Test hyperplane LSH deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from pigeonhole.llm import embedding_dedup
from pigeonhole.llm.embedding_dedup import HyperplaneLSH, find_near_duplicates
from tests.llm.corpora import find_component_ids, with_clashing_columns
from tests.support import assert_rows, create_df, session_settings

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def groups_by_brute_force(rows):
    def normalize(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(1)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]

    def has_edge(a, b):
        return (
            a != b
            and len(unit_vectors[a]) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= 0.95
        )

    for i, component_id in enumerate(find_component_ids(ids, has_edge)):
        n_links = sum(bool(has_edge(i, j)) for j in range(len(rows)))
        yield {
            "vec_id": ids[i],
            "n_links": n_links,
            "component_id": component_id,
            "kept": ids[i] == component_id,
        }


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_chained_clustered_and_exact_duplicates_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    chain = [
        [math.cos(step * 0.3), math.sin(step * 0.3), *[0.0] * 14] for step in range(12)
    ]
    cluster = 1 + rng.uniform(0.01, 0.3, (120, 1)) * rng.standard_normal((120, 16))
    vectors = [
        *chain,
        *cluster.tolist(),
        *[cluster[0].tolist()] * 30,
        *rng.standard_normal((100, 16)).tolist(),
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        result_df = find_near_duplicates(
            create_df(spark, rows, EMBEDDINGS_SCHEMA),
            recall=1 - 1e-7,
            block_rows=block_rows,
        )
    assert_rows(result_df, list(groups_by_brute_force(rows)))


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("A pair of the crowd was compared.")

    monkeypatch.setattr(embedding_dedup, "_close_rows", fail_if_called)
    rows = enumerate(
        (1 + 0.03 * np.random.default_rng(0).standard_normal((3000, 16))).tolist()
    )
    result_df = find_near_duplicates(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    assert result_df.groupBy("n_links", "component_id").count().collect() == [
        (2999, 0, 3000)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        *enumerate(invalid * 2),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (None, [1.0, 1.1]),
        (None, [1.0, -1.0]),
        (24, [0.9, 1.0]),
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert_rows(result_df, list(groups_by_brute_force(rows)))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**10])
def test_lsh_meets_target_recall_at_similarity_threshold(n_vectors):
    bases = np.linalg.qr(np.random.default_rng(1).standard_normal((3000, 64, 2))).Q
    first = bases[:, :, 0]
    second = bases @ [0.95, math.sqrt(1 - 0.95**2)]
    lsh = HyperplaneLSH.for_corpus(n_vectors, 0.95, recall=0.99)
    assert (lsh.buckets(first) == lsh.buckets(second)).any(axis=1).mean() > 0.98
