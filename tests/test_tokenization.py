"""Tests for the supervised boundary tokenizer and custom lexicon files."""

import json
import re
from collections import Counter

import pytest

from pigeonhole import cli
from pigeonhole.operators.boundary_tokenizer import BoundaryTokenizer
from pigeonhole.plans import corpus_sql, tokenization
from pigeonhole.sources.tables import read_table
from tests.support import assert_rows, create_df, run_duckdb_sql, read_table_rows


def test_tokenizer_generalizes_to_unseen_texts_and_quarantines_invalid_rows(
    spark, odd_dir, tmp_path
):
    actual_df = tokenization.tokenizer_holdout(spark, odd_dir, str(tmp_path))
    assert [row[1:] for row in sorted(actual_df.collect())] == [
        ("He 's Dr. Corn .", 2, 2, 2),
        ("\U0001f4c8 İ 's 2.5 % CAN NOT", 3, 3, 3),
        ("", 0, 0, 0),
        ("", 0, 0, 0),
        ("x" * 5000 + " up ." * 3000, 3000, 3000, 3000),
    ]
    reason_counts = Counter(
        row.reason for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    )
    assert reason_counts == {
        "no_text": 2,
        "not_annotated": 2,
        "cuts_out_of_order": 10,
        "cut_beside_white_space": 4,
    }


def test_boundary_f1_on_generated_texts(spark, generated_dir, tmp_path):
    tokenization.tokenizer_holdout(spark, f"{generated_dir}/sf0.01", str(tmp_path))
    assert (
        json.loads((tmp_path / "reports/boundary_scores.json").read_text())["f1"] > 0.93
    )


def test_untrained_tokenizer_predicts_no_boundaries(spark, empty_dir, tmp_path):
    tokenizer = BoundaryTokenizer.fit(
        read_table(spark, empty_dir, "annotated_texts"), str(tmp_path)
    )
    texts_df = create_df(spark, [(1, " it's\tup.")], "id int, text string")
    assert tokenizer.tokenize(texts_df, "id").collect() == [(1, "it's up.", [])]


def test_lexicon_usage(spark, data_dir):
    lines = [
        row
        for row in read_table_rows(data_dir, "lexicon_lines")
        if re.fullmatch("[^\r\n﻿]+", row["line"])
    ]
    punctuation = Counter(
        row["line"][0] for row in lines if row["list_name"] == "punctuation"
    )
    stop_words = Counter(
        row["line"] for row in lines if row["list_name"] == "stopwords"
    )
    texts = [
        row["text"].lower()
        for row in run_duckdb_sql(data_dir, corpus_sql.IMPORTED_TEXTS).to_pylist()
    ]
    token_lists = [
        re.split("[\t-\r ]", text.translate(dict.fromkeys(map(ord, punctuation), " ")))
        for text in texts
    ]
    expected = [
        dict(
            list_name=name,
            entry=entry,
            n_lines=n,
            n_removed=sum(match_counts),
            n_files=sum(map(bool, match_counts)),
        )
        for name, entries, docs in [
            ("punctuation", punctuation, texts),
            ("stopwords", stop_words, token_lists),
        ]
        for entry, n in entries.items()
        for match_counts in [[doc.count(entry) for doc in docs]]
    ]
    assert_rows(tokenization.lexicon_usage(spark, data_dir), expected)


def test_cli_clean_uses_custom_lexicon_files(spark, tmp_path):
    (tmp_path / "corpus/training/crude").mkdir(parents=True)
    (tmp_path / "corpus/training/crude/1").write_text(
        "The oil-price rose, Traders said."
    )
    (tmp_path / "stop.txt").write_text("said.\r\ntraders\n")
    (tmp_path / "marks.txt").write_text("- hyphen\n,\n")
    command = f"clean --corpus {tmp_path}/corpus --out {tmp_path}/out --punctuation {tmp_path}/marks.txt".split()
    cli.main([*command, "--stop-words", f"{tmp_path}/stop.txt"])
    assert (
        spark.read.parquet(f"{tmp_path}/out/clean_texts").first().text
        == "the oil price rose"
    )
    with pytest.raises(FileNotFoundError, match="stopwords list .* does not exist"):
        cli.main([*command, "--stop-words", f"{tmp_path}/absent.txt"])
