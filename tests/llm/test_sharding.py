"""Test that shards are contiguous, balanced and complete."""

from collections import Counter
from itertools import accumulate
from operator import attrgetter

import pytest

from pigeonhole.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import session_settings, read_table_rows


def validate_layout(layout_df, rows, n_shards):
    assignments = sorted(layout_df.collect(), key=lambda row: (row.shard, row.slot))
    sizes = [len((row[1] or "").encode()) + 1 for row in rows]
    assert Counter((row.doc_id, row.size) for row in assignments) == Counter(
        zip([row[0] for row in rows], sizes)
    )
    assert all(0 <= row.shard < n_shards for row in assignments)
    for shard in range(n_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        *offsets, shard_bytes = accumulate([row.size for row in shard_rows], initial=0)
        assert [(row.slot, row.byte_offset) for row in shard_rows] == list(
            enumerate(offsets)
        )
        assert abs(shard_bytes - sum(sizes) / n_shards) <= max(sizes)
    return assignments


def test_shard_boundaries_follow_cumulative_size_across_range_partitions(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 37)) for doc_id in range(400)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = validate_layout(
            assign_shards(documents(spark, rows[::-1]), 7), rows, 7
        )
    *offsets, total_bytes = accumulate([row.size for row in assignments], initial=0)
    assert [row.doc_id for row in assignments] == list(range(400))
    assert [row.shard for row in assignments] == [
        int((offset + row.size / 2) * 7 / total_bytes)
        for offset, row in zip(offsets, assignments)
    ]


def test_colocates_duplicate_texts_unless_shards_would_be_skewed(spark):
    texts = [
        *[generate_text(n // 4, 10) for n in range(400)],
        *["the same"] * 1500,
        generate_text("largest", 70),
    ]
    rows = list(enumerate(texts))
    assignments = validate_layout(
        assign_shards(documents(spark, rows), 16, by_content=True), rows, 16
    )
    shards_per_text = Counter(
        text for text, _ in {(texts[row.doc_id], row.shard) for row in assignments}
    )
    assert [text for text, n_shards in shards_per_text.items() if n_shards > 1] == [
        "the same"
    ]


@pytest.mark.parametrize("by_content", [False, True])
def test_write_shards_handles_edge_cases_and_column_name_collisions(
    spark, tmp_path, by_content
):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    layout_df = assign_shards(docs_df, 50, by_content)
    assert "Python" not in layout_df._jdf.queryExecution().executedPlan().toString()
    assignments = validate_layout(layout_df, make_edge_case_rows(), 50)
    write_shards(docs_df, layout_df, f"{tmp_path}/shards")
    written_rows = (
        spark.read.parquet(f"{tmp_path}/shards").orderBy("shard", "slot").collect()
    )
    get_assignment = attrgetter("doc_id", "shard", "slot")
    assert list(map(get_assignment, written_rows)) == list(
        map(get_assignment, assignments)
    )
    assert Counter(row[:4] for row in written_rows) == Counter(make_edge_case_rows())
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            row["slot"]
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in read_table_rows(shard_dir, file.stem)
        ]
        assert slots == list(range(len(slots)))


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4, by_content=True).collect() == []
