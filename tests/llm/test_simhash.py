"""Test SimHash fingerprints against a reference implementation, and the index against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pigeonhole.llm import jobs, simhash
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    find_component_ids,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, read_table_rows


def simhash_by_brute_force(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def groups_by_brute_force(rows):
    doc_ids = [row[0] for row in rows]
    fingerprints = [simhash_by_brute_force(row[1]) for row in rows]
    component_ids = find_component_ids(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        dict(doc_id=i, fingerprint=f"{bits:016x}", component_id=component_id)
        for i, bits, component_id in zip(doc_ids, fingerprints, component_ids)
    ]


@pytest.mark.parametrize(
    "distance, max_bucket", [(0, 4096), (2, 4096), (2, 3), (3, 5), (5, 4096)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    signed_rows = [
        (int.from_bytes(value.to_bytes(8), signed=True),) for value in set(fingerprints)
    ]
    actual = simhash.find_close_pairs(
        create_df(spark, signed_rows, "node bigint"), distance, max_bucket=max_bucket
    ).collect()
    expected = {
        frozenset(pair)
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    assert {frozenset(value % 2**64 for value in pair) for pair in actual} == expected


def test_handles_edge_cases_near_duplicates_and_column_name_collisions(spark):
    original = generate_text("original", 3000)
    rows = [
        *make_edge_case_rows(),
        (20, "One"),
        (21, "oNE\tTwo"),
        (22, "É"),
        *[(30 + n, f"{original} {n}") for n in range(9)],
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    expected = groups_by_brute_force(rows)
    groups_df = simhash.find_near_duplicates(docs_df)
    hex_fingerprint_expr = "format_string('%016x', fingerprint) AS fingerprint"
    assert_rows(
        groups_df.selectExpr("doc_id", hex_fingerprint_expr, "component_id"), expected
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [
        1,
        2,
        5,
        6,
        8,
        9,
        9,
        None,
        None,
        -11,
        2**62,
        13,
        14,
        15,
        20,
        21,
        22,
        30,
    ]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        expected_ids, key=str
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_generated_documents(spark, generated_dir):
    data_dir = str(generated_dir / "sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(
        jobs.simhash_near_dedup(spark, data_dir).drop("kept"),
        groups_by_brute_force(rows),
    )
