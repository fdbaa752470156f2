"""Tests for text expressions, text cleaning and the learned tokenizer."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import col

from pigeonhole.functions import text
from pigeonhole.operators import cleaning
from pigeonhole.operators.featurizer import tokenize
from pigeonhole.operators.learned_tokenizer import LearnedTokenizer
from pigeonhole.plans import corpus
from pigeonhole.plans.inputs_sql import STOP_WORDS
from pigeonhole.sources.lexicons import ENGLISH_PUNCTUATION, Lexicon
from tests.support import create_df, collect_rows

edge_case_texts = st.lists(
    st.text("aB é\t\n\r\x0b\x0c\x00\x1f\x85\xa0\u2028.Σİ", max_size=12),
    min_size=60,
    max_size=60,
)


def create_texts_df(spark, texts):
    return create_df(spark, enumerate(texts), "row_id int, text string")


def apply(spark, column_fn, texts):
    return [
        row[0]
        for row in create_texts_df(spark, texts)
        .select(column_fn(col("text")))
        .collect()
    ]


@given(texts=edge_case_texts)
@settings(max_examples=8, deadline=None, database=None)
def test_expressions_match_python_and_spark_ml(spark, texts):
    trim_chars = "".join(map(chr, range(33)))
    lines_per_doc = [
        [line.strip(trim_chars) for line in re.split("[\r\n]", doc)] for doc in texts
    ]
    assert apply(spark, text.flatten_lines, texts) == [
        " ".join(filter(None, lines)) for lines in lines_per_doc
    ]
    assert apply(spark, text.words, texts) == [doc.lower().split() for doc in texts]

    # Exclude sigma because Java's final-sigma lowercasing rule differs from Unicode's.
    texts = [doc.replace("Σ", "") for doc in texts]
    expected_df = Tokenizer(inputCol="text", outputCol="tokens").transform(
        create_texts_df(spark, texts)
    )
    assert apply(spark, text.tokens, texts) == [
        row.tokens for row in expected_df.collect()
    ]


def test_flatten_lines_handles_long_space_runs_in_linear_time(spark):
    spaces = " " * 1_000_000
    assert apply(spark, text.flatten_lines, [f"a{spaces}b{spaces}\nc"]) == [
        f"a{spaces}b c"
    ]


def test_tokenize_keeps_inner_empty_tokens_and_removes_stop_words(spark):
    actual = tokenize(
        create_texts_df(spark, ["The  Oil, rose ", " a\tb", "", "  "])
    ).collect()
    assert [row.all_tokens for row in actual] == [
        ["the", "", "oil,", "rose"],
        ["", "a", "b"],
        [""],
        [],
    ]
    assert [row.tokens for row in actual] == [["", "oil,", "rose"], ["", "b"], [""], []]


def test_sql_stop_words_match_spark_defaults(spark):
    assert sorted(STOP_WORDS) == sorted(
        StopWordsRemover.loadDefaultStopWords("english")
    )


@pytest.mark.parametrize(
    ("marks", "expected"),
    [(ENGLISH_PUNCTUATION, "the u s  won t "), ("", "the u.s. won't!")],
)
def test_punctuation_is_replaced_with_spaces_after_collapsing_whitespace(
    spark, marks, expected
):
    assert apply(
        spark,
        lambda column: text.strip_punctuation(column, marks),
        [" The  U.S. won't!"],
    ) == [expected]


@pytest.mark.parametrize(
    "inline_limit", [20_000, 3], ids=["inline stop list", "joined stop list"]
)
def test_cleaning_preserves_word_order_and_duplicates(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(cleaning, "MAX_INLINE_STOP_WORDS", inline_limit)
    texts_df = create_texts_df(
        spark, ["The U.S. won't cut oil-prices!", "z oil the oil a\\b", "the, of", ""]
    )
    cleaned_df = cleaning.clean_texts(
        texts_df, Lexicon.english(spark), "row_id"
    ).orderBy("row_id")
    assert [row.text for row in cleaned_df.collect()] == [
        "u won cut oil prices",
        "z oil oil a\\b",
        "",
        "",
    ]


def test_lexicon_reads_full_lines_as_stop_words_and_first_characters_as_punctuation(
    spark, tmp_path
):
    (tmp_path / "stop.txt").write_text("the\nwill \nthe\n")
    (tmp_path / "marks.txt").write_text("# number sign\n\n!\n#\n")
    lexicon = Lexicon.from_files(spark, f"{tmp_path}/stop.txt", f"{tmp_path}/marks.txt")
    assert lexicon.marks == "!#"
    assert sorted(row.word for row in lexicon.stop_words.collect()) == ["the", "will "]


def test_learned_tokenizer_generalizes_to_unseen_words(spark, tmp_path):
    training_texts = [
        "oil rose at six o'clock",
        "gas rose; oil fell",
        "oil/gas fell",
        "gas won't rise",
        "(oil) gas fell",
    ]
    LearnedTokenizer.fit(
        create_texts_df(spark, [*training_texts, "oil\xa0rose"]), str(tmp_path)
    )
    tokenizer = LearnedTokenizer.load(spark, str(tmp_path))
    assert apply(
        spark, tokenizer.tokenize, ["wheat/corn can't; (barley) a@b\xa0rye", ""]
    ) == [
        ["wheat", "/", "corn", "can't", ";", "(", "barley", ")", "a@b", "rye"],
        [],
    ]


def test_learned_cleaning_covers_same_files_and_removes_punctuation_and_stop_words(
    spark, data_dir
):
    lexicon = Lexicon.from_lines(
        spark.read.parquet(f"{data_dir}/lexicon_lines.parquet")
    )
    stop_words = {row.word for row in lexicon.stop_words.collect()} - {""}
    baseline = {
        row["path"]: row["clean_text"]
        for row in collect_rows(corpus.clean_corpus(spark, data_dir))
    }
    actual = {
        row["path"]: row["clean_text"]
        for row in collect_rows(corpus.clean_with_learned_tokenizer(spark, data_dir))
    }
    assert actual.keys() == baseline.keys()
    for path, clean_text in actual.items():
        assert (
            not set(clean_text) & set(lexicon.marks)
            and not set(clean_text.split(" ")) & stop_words
        )
        remaining_tokens = iter(clean_text.split(" "))
        assert all(
            word in remaining_tokens
            for word in baseline[path].split(" ")
            if word.isalnum()
        )
