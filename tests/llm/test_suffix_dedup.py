"""Test the suffix sorter against ``sorted``, and substring deduplication against a brute-force sliding window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pigeonhole.llm import jobs, suffix_dedup
from pigeonhole.llm.suffix_dedup import remove_repeated_strings
from pigeonhole.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    documents,
    is_earlier,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, session_settings, read_table_rows


def deduplicate_by_brute_force(rows, length=50):
    rows, first_doc_ids = [(row[0], (row[1] or "").encode()) for row in rows], {}
    for doc_id, data in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if is_earlier(first_doc_ids[data[start : start + length]], doc_id):
                duplicate_mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": len(data) - len(kept_bytes),
            "n_spans": len(spans),
            "removed_spans": spans,
            "kept_bytes": kept_bytes,
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }


def assert_matches_brute_force(actual_df, rows, length=50):
    expected = list(deduplicate_by_brute_force(rows, length))
    assert_rows(
        actual_df.select("doc_id", "n_removed", "removed_spans", "kept_bytes"), expected
    )


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff\0a", b"abcde"]),
            st.integers(1, 90),
        ),
        max_size=8,
    )
)
def test_concatenated_buckets_form_suffix_array(runs):
    text = b"".join(pattern * count for pattern, count in runs) * 2
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size=40
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    deduplicated_df = remove_repeated_strings(docs_df)
    assert_matches_brute_force(deduplicated_df, make_edge_case_rows())
    assert sorted(deduplicated_df.columns) == sorted([*docs_df.columns, "kept_bytes"])
    assert deduplicated_df.where("doc_id = 2").select(
        "kept_text", "row", "start"
    ).first() == (None, "mine", "mine")


@pytest.mark.parametrize("length, crowded_from", [(8, 4096), (13, 3), (50, 2)])
def test_removes_frequent_duplicates_across_batch_and_block_boundaries(
    spark, monkeypatch, length, crowded_from
):
    for name, value in {
        "_BATCH_BYTES": 700,
        "_SUFFIXES_PER_STEP": 90,
        "_RUNS_PER_CUT": 30,
    }.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    rng = random.Random(length)
    source_text = "".join(rng.choices("ab", k=900))

    def sample_fragment():
        start = rng.randrange(len(source_text))
        size = rng.choice([3, length - 1, length, length + 1, 3 * length])
        return source_text[start : start + size] + rng.choice("xyz")

    rows = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randrange(14))))
        for doc_id in range(60)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    ):
        assert_matches_brute_force(
            remove_repeated_strings(documents(spark, rows), length, crowded_from),
            rows,
            length,
        )


def test_text_remains_valid_utf8_when_multibyte_character_is_split(spark):
    passage = generate_text(0, 30)
    deduplicated_df = remove_repeated_strings(
        documents(spark, [(1, f"😀{passage}é"), (2, f"x🙀{passage}è!")])
    )
    assert deduplicated_df.where("doc_id = 2").select(
        "kept_bytes", "kept_text"
    ).first() == (b"x\xf0\x9f\x99\xa8!", "x!")


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_strings(documents(spark, []), 7)


def test_job_matches_brute_force_on_generated_documents(spark, generated_dir):
    data_dir = str(generated_dir / "sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(
        jobs.suffix_array_dedup(spark, data_dir), list(deduplicate_by_brute_force(rows))
    )
