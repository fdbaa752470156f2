"""Word-based language identification with character n-gram backoff (after Jauhiainen et al. 2016)."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from pigeonhole.execution import skew_aware_join, share, repartition_if_small
from pigeonhole.llm.arrays import (
    HASH_MULTIPLIER,
    group_starts,
    concat_ranges,
    chunk_ranges,
)
from pigeonhole.llm.documents import text_or_empty, unwrap_rows, text_as_utf8, wrap_rows
from pigeonhole.sources.storage import materialize, scratch_tables

UNDETERMINED_LANGUAGE = "und"
# In the frequency table, `n` is the n-gram length, or this sentinel for whole-word features.
WORD_LEVEL = 0
_WORD_PATTERN = r"[\p{L}\p{M}]+"
# Smoothing: every language gets this fraction of a feature's mean frequency across languages as a background.
_BACKGROUND_SHARE = 0.01
_BATCH_BYTES = 1 << 20
_BATCH_CELLS = 1 << 20
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def fit_frequencies(
    labelled_docs: DataFrame, sample_per_language: int = 2000, longest_ngram: int = 5
) -> DataFrame:
    """Compute per-language word and character n-gram frequencies from ``text`` and ``lang``.

    Returns the model as a DataFrame ``(n, feature, lang, frequency)`` that can be saved as a regular table.
    Languages with more than ``sample_per_language`` documents are hash-sampled down to about that many.
    Sampled documents are not truncated and the vocabulary is not pruned, regardless of the number of languages.
    Rows with a null text or language are ignored.
    """
    valid_docs = labelled_docs.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "doc_id", "text", "lang"
    )
    with scratch_tables(labelled_docs.sparkSession) as store:
        doc_counts = store(valid_docs.groupBy("lang").agg(count("*").alias("n_docs")))
        is_sampled = (
            pmod(xxhash64("doc_id", "text"), col("n_docs")) < sample_per_language
        )
        sampled = (
            skew_aware_join(valid_docs, doc_counts, ["lang"])
            .where(is_sampled)
            .select("lang", text_or_empty().alias("text"))
        )
        tokens = explode(
            regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
        ).alias("word")
        word_counts = (
            repartition_if_small(sampled)
            .select("lang", tokens)
            .groupBy("lang", "word")
            .count()
        )
        features = _extract_features(word_counts, longest_ngram)
        counts = store(
            features.groupBy("n", "feature", "lang").agg(F.sum("count").alias("count"))
        )

        totals = store(counts.groupBy("n", "lang").agg(F.sum("count").alias("total")))
        frequencies = skew_aware_join(counts, totals, ["n", "lang"]).withColumn(
            "frequency", col("count") / col("total")
        )
        return materialize(frequencies.select("n", "feature", "lang", "frequency"))


def _extract_features(word_counts: DataFrame, longest_ngram: int) -> DataFrame:
    """Explode each word into a whole-word feature and the character n-grams of the space-padded word."""
    padded = concat(lit(" "), "word", lit(" "))
    n = col("n")
    lengths = word_counts.withColumn(
        "n",
        explode(sequence(lit(WORD_LEVEL), least(lit(longest_ngram), length(padded)))),
    )
    last_start = when(n == WORD_LEVEL, 1).otherwise(length(padded) - n + 1)
    starts = lengths.withColumn("start", explode(sequence(lit(1), last_start)))
    feature = when(n == WORD_LEVEL, col("word")).otherwise(
        padded.substr(col("start"), n)
    )
    return starts.select("n", feature.alias("feature"), "lang", "count").where(
        "feature != ' '"
    )


def identify_languages(docs: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Add or overwrite ``lang_pred`` and ``score``, predicting each row's language from its full text only.

    A known word is scored by its log frequency in each language. An out-of-vocabulary word backs off to the
    mean score of its longest known n-grams. The language with the highest total is chosen, with ties broken by
    name. ``score`` is its softmax probability, with totals divided by the square root of the word count so
    that length alone doesn't saturate the confidence.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model is empty.
    A text in an unseen script scores the same in all languages. Empty input returns an empty result.
    """
    return unwrap_rows(
        _with_language_predictions(docs, frequencies),
        lang_pred=col("verdict.lang"),
        score=col("verdict.score"),
    )


def filter_identified_languages(
    docs: DataFrame,
    frequencies: DataFrame,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    Rows are returned unchanged. An empty model cannot score texts, so all rows containing a letter are kept.
    """
    if frequencies.isEmpty():
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    predicted_lang = col("verdict.lang")
    is_allowed = (
        predicted_lang != UNDETERMINED_LANGUAGE
        if languages is None
        else predicted_lang.isin(list(languages))
    )
    return unwrap_rows(
        _with_language_predictions(docs, frequencies).where(
            is_allowed & (col("verdict.score") >= min_score)
        )
    )


def _with_language_predictions(docs: DataFrame, frequencies: DataFrame) -> DataFrame:
    model = share(docs.sparkSession, _BackoffModel(frequencies.toArrow()))

    def predict_languages(texts: pa.Array) -> pa.Array:
        batch_ranges = chunk_ranges(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
        return pa.concat_arrays(
            [model.value.identify(texts[start:end]) for start, end in batch_ranges]
        )

    return wrap_rows(
        repartition_if_small(docs),
        arrow_udf(predict_languages, "lang string, score double")(text_as_utf8()).alias(
            "verdict"
        ),
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _SubstringHasher:
    """Polynomial rolling hash over code points that hashes any substring in constant time."""

    def __init__(self, code_points: np.ndarray) -> None:
        self._prefixes = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            np.full(len(code_points), HASH_MULTIPLIER).cumprod() * code_points,
            out=self._prefixes[1:],
        )
        self._unshift = np.full(
            len(code_points) + 1, pow(int(HASH_MULTIPLIER), -1, 1 << 64), np.uint64
        ).cumprod()

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]


def _hash_features(features: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.utf8_length(features).to_numpy()
    hashes = np.empty(len(features), np.uint64)
    for start, end in chunk_ranges(lengths, _BATCH_BYTES):
        hasher = _SubstringHasher(
            _code_points("".join(features[start:end].to_pylist()))
        )
        ends = np.cumsum(lengths[start:end])
        hashes[start:end] = hasher.hash(ends - lengths[start:end], ends)
    return hashes


class _BackoffLevel:
    """Sparse feature-by-language score matrix for one backoff level, indexed by feature hash.

    Each cell stores the log frequency relative to the feature's background frequency. The background is the
    same for all languages, so omitting it affects neither the prediction nor its probability.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        language_ids: np.ndarray,
        frequencies: np.ndarray,
        n_languages: int,
    ) -> None:
        order = np.lexsort((language_ids, hashes))
        hashes = hashes[order]
        frequencies = frequencies[order]
        starts = group_starts(hashes)
        self.known = pd.Index(hashes[starts])
        self._bounds = np.append(starts, len(hashes))
        background = (
            _BACKGROUND_SHARE * np.add.reduceat(frequencies, starts) / n_languages
        )
        self._gains = np.log1p(
            frequencies / np.repeat(background, np.diff(self._bounds))
        ).astype(np.float32)
        self._language_of = language_ids[order].astype(np.min_scalar_type(n_languages))

    def add_scores(
        self,
        scores: np.ndarray,
        word_ids: np.ndarray,
        feature_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Accumulate weighted feature scores in place into ``scores``, a language-by-word matrix."""
        starts = self._bounds[feature_ids]
        counts = self._bounds[feature_ids + 1] - starts
        for start, end in chunk_ranges(counts, _BATCH_CELLS):
            cell_idx = concat_ranges(starts[start:end], counts[start:end])
            input_idx = np.repeat(np.arange(start, end), counts[start:end])
            np.add.at(
                scores,
                (self._language_of[cell_idx], word_ids[input_idx]),
                self._gains[cell_idx] * weights[input_idx],
            )


class _BackoffModel:
    """Frequency model with levels in backoff order: whole words, then n-grams of decreasing length."""

    def __init__(self, table: pa.Table) -> None:
        labels = table["lang"].cast(pa.string())
        self.languages = np.array(sorted(labels.unique().to_pylist()), object)
        language_ids = pc.index_in(
            labels, pa.array(self.languages, pa.string())
        ).to_numpy()
        hashes = _hash_features(table["feature"])
        ngram_sizes = table["n"].to_numpy()
        frequencies = table["frequency"].to_numpy()
        self.levels: dict[int, _BackoffLevel] = {}
        for n in sorted(
            np.unique(ngram_sizes).tolist(), key=lambda n: (n != WORD_LEVEL, -n)
        ):
            mask = ngram_sizes == n
            self.levels[n] = _BackoffLevel(
                hashes[mask], language_ids[mask], frequencies[mask], len(self.languages)
            )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict a language and score for each UTF-8 text. Long texts are scored in chunks split at whitespace."""
        chunk_rows, chunks = [], []
        for row, text in enumerate(texts):
            chunks += _CHUNK_PATTERN.findall(text.as_py())
            chunk_rows += [row] * (len(chunks) - len(chunk_rows))
        totals = np.zeros((len(texts), 2 + len(self.languages)))
        for start, end in (
            chunk_ranges(np.fromiter(map(len, chunks), np.int64), _BATCH_BYTES)
            if self.levels
            else []
        ):
            np.add.at(totals, chunk_rows[start:end], self._tally(chunks[start:end]))
        has_letter = totals[:, 0] > 0
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if has_letter.any():
            n_words = totals[has_letter, 1:2]
            sums = totals[has_letter, 2:]
            labels[has_letter] = self.languages[sums.argmax(axis=1)]
            scores[has_letter] = 1 / np.exp(
                (sums - sums.max(axis=1, keepdims=True)) / np.sqrt(n_words)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def _tally(self, chunks: list[bytes]) -> np.ndarray:
        """Return one row per chunk: a has-letter flag, the word count, and the total score for each language."""
        lowered = [chunk.decode(errors="replace").lower() for chunk in chunks]
        bounds = np.cumsum([0, *(len(chunk) + 1 for chunk in lowered)])
        code_points = _code_points(f" {' '.join(lowered)} ")
        categories = np.zeros(code_points.max() + 1, "U1")
        for code_point in np.flatnonzero(np.bincount(code_points)):
            categories[code_point] = unicodedata.category(chr(code_point))
        in_word = np.isin(categories, ["L", "M"])[code_points]
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = word_bounds[::2], word_bounds[1::2]
        word_ids, word_scores = self._score_words(
            _SubstringHasher(np.where(in_word, code_points, ord(" "))), starts, ends
        )
        n_words = np.diff(np.searchsorted(starts, bounds))
        chunk_ids = np.repeat(np.arange(len(chunks)), n_words)
        sums = [
            np.bincount(chunk_ids, language_scores[word_ids], len(chunks))
            for language_scores in word_scores
        ]
        return np.column_stack(
            [
                np.logical_or.reduceat((categories == "L")[code_points], bounds[:-1]),
                n_words,
                *sums,
            ]
        )

    def _score_words(
        self, hasher: _SubstringHasher, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id of each occurrence and a language-by-word score matrix for the distinct words."""
        word_ids, word_hashes = pd.factorize(hasher.hash(starts, ends))
        occurrence_idx = np.empty(len(word_hashes), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        starts = starts[occurrence_idx]
        ends = ends[occurrence_idx]
        scores = np.zeros((len(self.languages), len(word_hashes)))
        unscored = np.arange(len(word_hashes))
        for n, level in self.levels.items():
            if n == WORD_LEVEL:
                unscored_idx = np.arange(len(unscored))
                hashes = word_hashes
            else:
                counts = np.maximum(ends[unscored] - starts[unscored] + 3 - n, 0)
                ngram_starts = concat_ranges(starts[unscored] - 1, counts)
                unscored_idx = np.repeat(np.arange(len(unscored)), counts)
                hashes = hasher.hash(ngram_starts, ngram_starts + n)
            feature_ids = level.known.get_indexer(hashes)
            unscored_idx = unscored_idx[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            n_known = np.bincount(unscored_idx, minlength=len(unscored))
            level.add_scores(
                scores, unscored[unscored_idx], feature_ids, 1 / n_known[unscored_idx]
            )
            unscored = unscored[n_known == 0]
        return word_ids, scores
