"""End-to-end tests for the corpus pipeline. All text is synthetic."""

import zlib
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def run_pipeline(spark, docs_df, data_dir):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    outputs = run_pipeline(spark, docs_df, tmp_path)
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    identified, doc_deduped, span_deduped, mixed, packed = (
        output.collect() for output in outputs
    )

    assert count_doc_ids(docs_df.collect()) - count_doc_ids(identified) == Counter(
        [2, 3, 4, 15]
    )
    assert count_doc_ids(identified) - count_doc_ids(doc_deduped) == Counter([7, 8])
    assert count_doc_ids(doc_deduped) - count_doc_ids(span_deduped) == Counter(
        [None, 2**62]
    )
    assert [
        row.doc_id for row in span_deduped if generate_text("shared", 80) in row.text
    ] == [5]
    assert all(row.n_chars == len(row.text) for row in span_deduped)
    assert set(mixed) <= set(span_deduped) and max(Counter(mixed).values()) == 2
    assert count_doc_ids(row for row in packed if row.piece == 0) == count_doc_ids(
        mixed
    )

    ids = {
        row.sequence_id: row.ids
        for row in corpus_pipeline.write_sequences(spark, f"{tmp_path}/out").collect()
    }
    assert sum(map(len, ids.values())) == 4 * sum(row.length for row in packed)
    assert all(
        zlib.crc32(ids[row.sequence_id][4 * row.offset :][: 4 * row.length])
        == row.ids_crc32
        for row in packed
    )


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    assert all(
        output.isEmpty()
        for output in run_pipeline(spark, documents(spark, []), tmp_path)
    )
    assert corpus_pipeline.write_sequences(spark, f"{tmp_path}/out").isEmpty()
