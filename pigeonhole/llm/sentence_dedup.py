"""Passage deduplication using sliding windows of sentences (as in Raffel et al. 2020)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from pigeonhole.execution import salted_join, repartition_if_small
from pigeonhole.llm.arrays import split_batches_by_bytes, mix_hash
from pigeonhole.llm.documents import DOC_KEY, key_columns, text_as_utf8
from pigeonhole.llm.spans import SPAN_COLUMNS, merge_spans, remove_spans
from pigeonhole.sources.storage import materialize, scratch_tables, short_lived_shuffles

# A sentence ends at a newline, at . ! ? followed by optional closing punctuation and then whitespace, or at
# their full-width forms. Trailing whitespace is part of the sentence.
_CLOSING_PUNCTUATION = r"""(?:["')\]]|”|’|»)*\s"""
_SENTENCE_END = re.compile(
    rf"(?:\n|\.{_CLOSING_PUNCTUATION}|!{_CLOSING_PUNCTUATION}|\?{_CLOSING_PUNCTUATION}|。|！|？)\s*".encode()
)
_BATCH_BYTES = 2 << 20
# Number of span hash buckets. They are processed sequentially so that only one bucket's shuffle data is on disk.
_PARTS = 4

# Parallel arrays holding each span's first sentence index, last sentence index and hash.
_Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine which spans of consecutive sentences are checked for duplicates.

    A span of ``sentences`` sentences qualifies if it has at least ``min_words`` words. Shorter spans repeat by
    chance, so they are extended to that length, once forwards and once backwards. This covers a duplicate
    passage end to end, however short its sentences are. A span with fewer sentences qualifies if it has at
    least ``long_words`` words, so duplicates of one or two long sentences are also detected.

    A passage may also start or end mid-sentence, so each sentence shorter than ``long_words`` is padded to that
    length in three ways: with the following words, with the preceding words, and with half of each. The sentence
    is removed where it repeats with the same context. Partially duplicated sentences are kept intact.
    """

    sentences: int = 3
    min_words: int = 10
    long_words: int = 30

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("A span needs at least one sentence and one word.")


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove sentences covered by a duplicate of an earlier span, ordering spans by ``doc_id`` and then position.

    Returns all rows with the columns added by ``spans.remove_spans``, which overwrite any of the same name.
    Spans are compared by 64-bit hash after lowercasing ASCII letters and normalizing whitespace.

    Null, empty and short texts are unchanged, and long texts are scanned in full. Rows with the same id,
    including duplicate rows, are not deduplicated against each other. Null ids sort last.
    Empty input returns an empty result.
    """
    spark = docs.sparkSession
    texts = repartition_if_small(docs.select(*key_columns(), text_as_utf8()))
    with short_lived_shuffles(spark), scratch_tables(spark) as store:
        schema = f"{SPAN_COLUMNS}, hash bigint, seen_in_text boolean"
        spans = store(
            texts.mapInArrow(lambda batches: _hash_spans(batches, rule), schema)
        )
        duplicates = spans.where("seen_in_text")
        for bucket in range(_PARTS):
            candidates = spans.where(
                ~col("seen_in_text") & (pmod("hash", lit(_PARTS)) == bucket)
            )
            hash_stats = candidates.groupBy("hash").agg(
                F.min("doc_no").alias("first_doc"), count("*").alias("n_docs")
            )
            cross_doc_spans = salted_join(
                candidates,
                store(hash_stats.where("n_docs > 1")),
                ["hash"],
                n_rows="n_docs",
            )
            duplicates = duplicates.unionByName(
                store(
                    cross_doc_spans.where("doc_no > first_doc").select(*spans.columns)
                )
            )
        merged = materialize(merge_spans(duplicates))
    return remove_spans(docs, merged)


def _iter_sentences(texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the row index, start and end byte offsets, word count and hash of each sentence."""
    for row, text in enumerate(texts.to_pylist()):
        ends = [match.end() for match in _SENTENCE_END.finditer(text)]
        for start, end in zip([0, *ends], [*ends, len(text)]):
            if words := text[start:end].lower().split():
                yield row, start, end, len(words), xxhash.xxh3_64_intdigest(
                    b" ".join(words)
                )


def _hash_spans(
    batches: Iterable[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "utf8", _BATCH_BYTES):
        sentences = np.fromiter(
            _iter_sentences(batch["utf8"]), np.dtype((np.uint64, 5))
        ).T
        rows, starts, ends, _, _ = sentences
        padded_spans = _hash_padded_sentences(
            batch["utf8"].to_pylist(), sentences, rule.long_words
        )
        for first_idx, last_idx, hashes in chain(_runs(sentences, rule), padded_spans):
            keys = batch.select(DOC_KEY).take(rows[first_idx])
            span_columns = {
                "start": starts[first_idx].astype(np.int32),
                "end": ends[last_idx].astype(np.int32),
                "hash": hashes.view(np.int64),
                "seen_in_text": pd.Index(
                    mix_hash(hashes, rows[first_idx])
                ).duplicated(),
            }
            yield pa.record_batch(dict(zip(DOC_KEY, keys.columns)) | span_columns)


def _runs(sentences: np.ndarray, rule: SpanRule) -> Iterator[_Spans]:
    """Yield the whole-sentence spans that satisfy ``rule``, grouped by increasing sentence count."""
    rows, _, _, n_words, hashes = sentences
    span_hashes = np.zeros_like(hashes)
    span_words = np.zeros_like(n_words)
    for last_offset in range(len(rows)):
        n_spans = len(rows) - last_offset
        is_candidate = rows[:n_spans] == rows[last_offset:]
        if last_offset >= rule.sentences:
            # A longer span is only needed if dropping its first or last sentence leaves it below min_words.
            is_candidate &= np.minimum(span_words[:-1], span_words[1:]) < rule.min_words
        if not is_candidate.any():
            break
        span_hashes = mix_hash(span_hashes[:n_spans], hashes[last_offset:])
        span_words = span_words[:n_spans] + n_words[last_offset:]
        required_words = (
            rule.min_words if last_offset + 1 >= rule.sentences else rule.long_words
        )
        first_idx = np.flatnonzero(is_candidate & (span_words >= required_words))
        yield first_idx, first_idx + last_offset, span_hashes[first_idx]


def _hash_padded_sentences(
    texts: list[bytes], sentences: np.ndarray, window_size: int
) -> Iterator[_Spans]:
    """Hash each short sentence with its context, at the start, middle and end of a window of ``window_size`` words."""
    rows, _, _, n_words, hashes = sentences
    n_words = n_words.astype(np.int64)
    sentence_texts = [
        texts[row][start:end] for row, start, end in zip(*sentences[:3].tolist())
    ]
    normalized = b" %b " % b" ".join(b" ".join(sentence_texts).lower().split())
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    word_rows = np.repeat(rows, n_words)
    n_padding = window_size - n_words
    for n_before in (np.zeros_like(n_padding), n_padding // 2, n_padding):
        window_starts = np.cumsum(n_words) - n_words - n_before
        valid_idx = np.flatnonzero(
            (n_padding > 0)
            & (window_starts >= 0)
            & (window_starts + window_size <= len(word_rows))
        )
        valid_idx = valid_idx[
            word_rows[window_starts[valid_idx]]
            == word_rows[window_starts[valid_idx] + window_size - 1]
        ]
        byte_ranges = zip(
            space_offsets[window_starts[valid_idx]].tolist(),
            space_offsets[window_starts[valid_idx] + window_size].tolist(),
        )
        context_hashes = np.fromiter(
            (
                xxhash.xxh3_64_intdigest(normalized[start:end])
                for start, end in byte_ranges
            ),
            np.uint64,
        )
        yield valid_idx, valid_idx, mix_hash(
            mix_hash(hashes[valid_idx], n_before[valid_idx].astype(np.uint64)),
            context_hashes,
        )
