"""Test token chunks against direct tokenizer output, and sequence packing against a brute-force reference."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pigeonhole.llm import jobs, tokenizing
from pigeonhole.llm.documents import row_order
from pigeonhole.llm.packing import (
    assemble_sequences,
    pack_sequences,
    pack_in_phases,
    plan_placements,
)
from pigeonhole.llm.tokenizing import tokenize_and_chunk, tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, read_table_rows


def pack_by_brute_force(lengths, capacity):
    large_chunks = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large_chunks:
        sequences.append([large_chunks.pop()])
        if candidate_chunks := [
            length for length in large_chunks if length + sequences[-1][0] <= capacity
        ]:
            large_chunks.remove(candidate_chunks[-1])
            sequences[-1].append(candidate_chunks[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_sequences := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidate_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def compute_expected_pieces(rows, file_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            metadata = {
                "doc_id": doc_id,
                "piece": chunk_index,
                "start": start,
                "length": len(chunk),
            }
            yield {**metadata, "ids": chunk.tobytes(), "ids_crc32": zlib.crc32(chunk)}


def filled_lengths(placements):
    """Return sorted sequence lengths from ``(sequence_id, offset, length)`` placements, asserting there are no gaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*chunks) for chunks in sequences.values()):
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    return sorted(sum(chunks[-1]) for chunks in sequences.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_packing_matches_brute_force(histogram):
    length_by_rank, placements = {}, []
    for length, first_rank, count, first_sequence, per_seq, offset in plan_placements(
        histogram, 30
    ):
        length_by_rank |= dict.fromkeys(range(first_rank, first_rank + count), length)
        placements += [
            (first_sequence + n // per_seq, offset + n % per_seq * length, length)
            for n in range(count)
        ]
    lengths = sorted(Counter(histogram).elements())
    assert length_by_rank == dict(enumerate(lengths))
    assert filled_lengths(placements) == pack_by_brute_force(lengths, 30)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_on_edge_case_rows(spark, monkeypatch, file_name):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 5000)
    texts = [
        "a<|endoftext|>b <|ENDOFTEXT|>",
        "e ́ é ΟΔΟΣ Σ İ",
        "it 's it's   \x1c \x85 x\x0by",
        " ",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    chunks_df = tokenize_and_chunk(
        with_clashing_columns(documents(spark, rows)),
        tokenizer_path(file_name),
        128,
        end_id=0,
    )
    assert_rows(chunks_df, list(compute_expected_pieces(rows, file_name, 128)))


def test_word_cache_preserves_token_ids_when_normalization_shifts_characters(spark):
    rng = random.Random(0)
    chars = "aE'1. \n\u0301\u0323\u0344\u0958\u0f73\u1100\u1161\u11a8\u2000\u212b\ufb2c\U0001d160İΣ"
    rows = [(doc_id, "".join(rng.choices(chars, k=40))) for doc_id in range(2000)]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), tokenizer_path(jobs.TOKENIZER_FILE), 2048, end_id=0
    )
    assert_rows(
        chunks_df, list(compute_expected_pieces(rows, jobs.TOKENIZER_FILE, 2048))
    )


def test_sequences_contain_chunks_at_assigned_offsets(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, make_edge_case_rows()),
        tokenizer_path(jobs.TOKENIZER_FILE),
        512,
        end_id=0,
    )
    packed_df = pack_sequences(with_clashing_columns(chunks_df), 512)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(len(row.ids) == 4 * row.length <= 4 * 512 for row in sequences.values())
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_handles_invalid_lengths_and_empty_input(spark):
    df = create_df(
        spark,
        [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)],
        "doc_id int, piece int, length int",
    )
    assert [
        row.sequence_id for row in pack_sequences(df, 10).orderBy("doc_id").collect()
    ] == [None, None, None, 0]
    assert jobs.plan_sequences(documents(spark, [])).collect() == []


@pytest.mark.parametrize("min_sequences, n_phases", [(10, 5), (100, 2), (1000, 1)])
def test_phases_preserve_order_and_match_brute_force_packing(
    spark, min_sequences, n_phases
):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(1, 30)) for doc_id in range(500)]
    rows += [(None, 0, 7), *[(200, 1, 9)] * 3, (2, 1, None)]
    chunks_df = with_clashing_columns(
        create_df(spark, rows, "doc_id bigint, piece int, length int")
    )
    chunks_df = chunks_df.withColumn(
        "position", chunks_df.doc_id * 7919 % 200
    ).withColumn("phase", chunks_df.place)
    packed = pack_in_phases(
        chunks_df, 30, max_phases=5, min_sequences=min_sequences
    ).collect()
    assert Counter((row.doc_id, row.piece, row.length) for row in packed) == Counter(
        rows
    )
    assert [row.length for row in packed if row.sequence_id is None] == [None]

    assigned = [row for row in packed if row.length]
    for sort_key in (
        lambda row: row.sequence_id,
        lambda row: (row.position or 0, row.doc_id or 0, row.piece),
    ):
        assert [row.phase for row in sorted(assigned, key=sort_key)] == sorted(
            row.phase for row in assigned
        )
    lengths_by_phase = [
        [row.length for row in assigned if row.phase == phase]
        for phase in range(n_phases)
    ]
    assert max(map(sum, lengths_by_phase)) - min(map(sum, lengths_by_phase)) <= 2 * 30
    expected = sorted(
        length
        for lengths in lengths_by_phase
        for length in pack_by_brute_force(lengths, 30)
    )
    assert (
        filled_lengths((row.sequence_id, row.offset, row.length) for row in assigned)
        == expected
    )


def test_small_corpus_preserves_order_and_uses_all_phases(spark):
    rows = [(n * 37 % 100, generate_text(n, 40)) for n in range(100)]
    plan = jobs.plan_sequences(documents(spark, rows)).collect()
    assert {row.phase for row in plan} == set(range(16))
    plan.sort(key=lambda row: row.position)
    assert [row.doc_id for row in plan] == [doc_id for doc_id, _ in rows]
    assert [row.position for row in plan] == list(
        accumulate((row.length for row in plan[:-1]), initial=0)
    )
    assert [row.phase for row in plan] == [
        row.phase for row in sorted(plan, key=lambda row: row.sequence_id)
    ]


def test_row_order_is_preserved_when_larger_parquet_files_are_read_first(
    spark, tmp_path
):
    source_df = spark.range(40, numPartitions=4).selectExpr(
        "id", "sequence(0, id * id) AS filling", "'mine' AS _metadata"
    )
    source_df.write.parquet(f"{tmp_path}/rows")
    parquet_df = spark.read.parquet(f"{tmp_path}/rows")
    assert [row.id for row in parquet_df.collect()] != list(range(40))
    for df in (source_df, parquet_df):
        assert [
            doc_id for _, doc_id in sorted(df.select(row_order(df), "id").collect())
        ] == list(range(40))


def test_packing_job_matches_brute_force_on_generated_documents(spark, generated_dir):
    data_dir = str(generated_dir / "sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = list(compute_expected_pieces(rows, jobs.TOKENIZER_FILE, 2048))
    packed_df = jobs.best_fit_packing(spark, data_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = filled_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert sequence_lengths == pack_by_brute_force(
        [chunk["length"] for chunk in expected], 2048
    )
    assert sum(sequence_lengths) / (2048 * len(sequence_lengths)) > 0.99
