"""Test language identification against a per-word reference scorer and check its held-out accuracy."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
import regex

from pigeonhole.llm import jobs
from pigeonhole.llm.language_id import (
    WORD_LEVEL,
    fit_frequencies,
    identify_languages,
    filter_identified_languages,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, read_table_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "xa": "ba ke li mo nu".split(),
    "xb": "ba str ung ö ich".split(),
    "xc": "да не ко ли ba".split(),
}


@pytest.fixture(scope="module")
def frequencies(spark):
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    return fit_frequencies(
        with_clashing_columns(
            documents(spark, [*rows, (9, None, "xd"), (None, "zzz", None)])
        )
    )


def identify_language_by_brute_force(text, model):
    words = regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    if not any(char.isalpha() for word in words for char in word):
        return {"lang_pred": "und", "score": 0.0}
    log_scores = np.zeros(len(SYLLABLES))
    for word in words:
        padded = f" {word} "
        ngram_levels = [
            [(n, padded[i : i + n]) for i in range(len(padded) - n + 1)]
            for n in range(5, 0, -1)
        ]
        for features in [[(WORD_LEVEL, word)], *ngram_levels]:
            if log_probs := [
                model[feature] for feature in features if feature in model
            ]:
                log_scores += sum(log_probs) / len(log_probs)
                break
    odds = np.exp((log_scores - log_scores.max()) / math.sqrt(len(words)))
    return {
        "lang_pred": sorted(SYLLABLES)[log_scores.argmax()],
        "score": 1 / odds.sum(),
    }


def test_scores_match_brute_force_with_edge_case_rows_and_column_name_collisions(
    spark, frequencies
):
    feature_freqs = defaultdict(lambda: np.zeros(len(SYLLABLES)))
    for n, feature, lang, frequency in frequencies.collect():
        feature_freqs[n, feature][sorted(SYLLABLES).index(lang)] = frequency
    model = {
        feature: np.log(freqs + 0.01 * freqs.mean())
        for feature, freqs in feature_freqs.items()
    }
    texts = [
        "BA",
        "ba-ke",
        "strstrstrstrstrung",
        "qöq",
        "КОЛИДА ba",
        "中文",
        "́",
        "İ ké",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    result_df = identify_languages(
        with_clashing_columns(documents(spark, rows)), frequencies
    )
    expected = [
        {
            "doc_id": row[0],
            "text": row[1],
            **identify_language_by_brute_force(row[1], model),
        }
        for row in rows
    ]
    assert_rows(
        result_df.select("doc_id", "text", "lang_pred", "score"),
        expected,
        tolerance=1e-4,
    )


def test_frequencies_match_hand_computed_values(spark):
    freq_df = fit_frequencies(
        documents(spark, [(1, "Ab, ab b!", "xa")]), longest_ngram=2
    )
    expected = {
        (WORD_LEVEL, "ab"): 2 / 3,
        (WORD_LEVEL, "b"): 1 / 3,
        (1, "a"): 2 / 5,
        (1, "b"): 3 / 5,
    }
    expected |= {(2, " a"): 2 / 8, (2, "ab"): 2 / 8, (2, "b "): 3 / 8, (2, " b"): 1 / 8}
    assert {
        (row.n, row.feature): row.frequency for row in freq_df.collect()
    } == expected


def test_retains_all_features_with_many_languages(spark):
    # 300 synthetic languages with disjoint ten-letter alphabets.
    alphabets = {
        f"x{n}": [chr(0x4E00 + 10 * n + i) for i in range(10)] for n in range(300)
    }
    vocab = {
        lang: [a + b for a in chars for b in chars] + [chars[0] * 50]
        for lang, chars in alphabets.items()
    }
    freq_df = fit_frequencies(
        documents(spark, [(0, " ".join(words), lang) for lang, words in vocab.items()])
    )
    learned_words = {
        (row.feature, row.lang)
        for row in freq_df.where(freq_df.n == WORD_LEVEL).collect()
    }
    assert len(learned_words) == 300 * 101 and all(
        word in vocab[lang] for word, lang in learned_words
    )
    assert (
        freq_df.groupBy("n", "lang")
        .sum("frequency")
        .where("abs(`sum(frequency)` - 1) > 1e-9")
        .isEmpty()
    )

    rows = [
        (0, "".join(chars[-length:]), lang)
        for lang, chars in alphabets.items()
        for length in (1, 2, 3)
    ]
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(documents(spark, rows), freq_df).collect()
    )


def test_filter_drops_unidentified_documents(spark, frequencies):
    docs_df = documents(
        spark, list(enumerate(["kelimo nuke", "ichung ö", "中文", "123", None]))
    )
    assert (
        sorted(filter_identified_languages(docs_df, frequencies).collect())
        == docs_df.collect()[:2]
    )
    assert [
        row.doc_id
        for row in filter_identified_languages(
            docs_df, frequencies, languages=["xb"]
        ).collect()
    ] == [1]


def test_handles_empty_training_set_and_empty_input(spark, frequencies):
    docs_df = documents(spark, [(1, "word", None), (2, "42", None)])
    empty_df = documents(spark, [])
    empty_freq_df = fit_frequencies(empty_df)
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, empty_freq_df).collect()
    } == {("und", 0.0)}
    assert [
        row.doc_id
        for row in filter_identified_languages(docs_df, empty_freq_df).collect()
    ] == [1]
    assert identify_languages(empty_df, frequencies).collect() == []


def test_held_out_accuracy_on_generated_documents(spark, generated_dir):
    data_dir = str(generated_dir / "sf0.01")
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    result = jobs.language_identification(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )
