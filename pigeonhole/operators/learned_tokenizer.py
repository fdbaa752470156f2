"""An unsupervised tokenizer that learns when a symbol is a token boundary and when it is part of a word.

Whitespace is always a boundary, but a symbol adjacent to a word is ambiguous: ``oil;`` is two
tokens, while ``o'clock`` is one. Corpus frequencies resolve this without annotation. An occurrence
of a symbol counts as a boundary if the adjacent words appear standalone at least as often as they
appear joined by it. Counts are aggregated by symbol and neighbouring character classes, so the
model generalizes to unseen words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    when,
)

from pigeonhole.execution import skew_aware_join
from pigeonhole.functions.text import escape_char_class, split_on_delimiters
from pigeonhole.sources.model_store import load_model, save_model
from pigeonhole.sources.storage import materialize

_ARTIFACT_KIND = "tokenizer"
_ALPHANUMERIC = r"\p{L}\p{M}\p{N}"
_INVISIBLE = r"[\p{Z}\p{Cc}\p{Cf}]"
# Character classes that can be adjacent to a symbol. Word edges are handled separately.
_CHAR_CLASS_PATTERNS = {
    "letter": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "symbol": rf"[^\s{_ALPHANUMERIC}]",
}


@dataclass(frozen=True)
class LearnedTokenizer:
    """A fitted tokenizer. ``contexts`` has one ``(before, symbol, after, n, p_boundary)`` row per symbol context."""

    contexts: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame, path: str) -> LearnedTokenizer:
        """Fit on the ``text`` column and save the model. After one pass, only distinct words are processed."""
        words = texts.select(explode(split_on_delimiters(col("text"))).alias("word"))
        vocabulary = materialize(words.groupBy("word").agg(count("*").alias("n")))
        symbol_counts = _count_symbol_contexts(vocabulary)
        for side in ("before", "after"):
            symbol_counts = skew_aware_join(
                symbol_counts,
                vocabulary.toDF(f"piece_{side}", f"alone_{side}"),
                [f"piece_{side}"],
                "left",
            )
        is_boundary = expr("""
            (before IN ('edge', 'symbol') OR coalesce(alone_before, 0) >= n)
            AND (after IN ('edge', 'symbol') OR coalesce(alone_after, 0) >= n)""")
        contexts = symbol_counts.groupBy("before", "symbol", "after").agg(
            F.sum("n").alias("n"),
            (F.sum(when(is_boundary, col("n")).otherwise(0)) / F.sum("n")).alias(
                "p_boundary"
            ),
        )
        return cls(
            **save_model(path, _ARTIFACT_KIND, {}, {"contexts": contexts}).tables
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedTokenizer:
        """Load a saved tokenizer."""
        return cls(**load_model(spark, path, _ARTIFACT_KIND).tables)

    def tokenize(self, text: Column) -> Column:
        """Split on whitespace and around each symbol whose boundary probability in context is above 0.5.

        Each such symbol becomes a separate token, unless it is invisible, like a no-break space.
        """
        padded_text = (
            regexp_replace(text, self._boundaries, " $0 ") if self._boundaries else text
        )
        return split_on_delimiters(regexp_replace(padded_text, f" {_INVISIBLE} ", " "))

    @cached_property
    def _boundaries(self) -> str:
        """The model as one regex: a set of symbols for each of at most 16 pairs of neighbouring character classes."""
        boundary_contexts = self.contexts.where("p_boundary > 0.5").groupBy(
            "before", "after"
        )
        rules = sorted(
            boundary_contexts.agg(sort_array(collect_set("symbol"))).collect()
        )
        if not rules:
            return ""
        alternatives = [
            (r"(?<!\S)" if before == "edge" else f"(?<={_CHAR_CLASS_PATTERNS[before]})")
            + f"[{escape_char_class(symbols)}]"
            + (r"(?!\S)" if after == "edge" else f"(?={_CHAR_CLASS_PATTERNS[after]})")
            for before, after, symbols in rules
        ]
        return f"(?={_CHAR_CLASS_PATTERNS['symbol']})(?:{'|'.join(alternatives)})"


def _count_symbol_contexts(vocabulary: DataFrame) -> DataFrame:
    """Count each symbol's occurrences per pair of adjacent segments, which are words, symbols or null."""
    symbol_pattern = _CHAR_CLASS_PATTERNS["symbol"]
    segments = regexp_extract_all(
        "word", lit(f"[{_ALPHANUMERIC}]+|{symbol_pattern}"), 0
    )
    segmented_words = vocabulary.where(col("word").rlike(symbol_pattern)).select(
        segments.alias("pieces"), "n"
    )
    neighbours_sql = """inline(transform(pieces, (piece, place) -> named_struct(
        'piece_before', get(pieces, place - 1), 'symbol', piece, 'piece_after', get(pieces, place + 1))))"""
    occurrences = segmented_words.selectExpr(neighbours_sql, "n").where(
        col("symbol").rlike(symbol_pattern)
    )
    symbol_counts = occurrences.groupBy("piece_before", "symbol", "piece_after").agg(
        F.sum("n").alias("n")
    )
    return symbol_counts.withColumns(
        {
            "before": _classify_character(right("piece_before", lit(1))),
            "after": _classify_character(left("piece_after", lit(1))),
        }
    )


def _classify_character(character: Column) -> Column:
    class_exprs = [
        when(character.rlike(pattern), char_class)
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
    ]
    return coalesce(*class_exprs, lit("edge"))
