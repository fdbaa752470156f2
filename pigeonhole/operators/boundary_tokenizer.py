"""A supervised tokenizer that learns token boundaries not marked by whitespace from annotated texts.

A *cut* is the code point offset of such a boundary. Each position inside a word is described by six
contexts, from the character classes of its two neighbours to the full word segments on both sides. The
model counts boundaries per context and smooths each estimate with a coarser context as its prior. This
lets it learn abbreviations, prefixes and suffixes, and back off to coarser contexts for unseen input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    forall,
    get,
    inline,
    isnull,
    least,
    left,
    lit,
    lower,
    lpad,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    right,
    rpad,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    try_divide,
    when,
)

from pigeonhole.execution import skew_aware_join, get_shuffle_partitions
from pigeonhole.functions.text import WHITE_SPACE
from pigeonhole.sources.model_store import load_model, save_model
from pigeonhole.sources.storage import materialize

_ARTIFACT_KIND = "boundary tokenizer"
# All whitespace is normalized to spaces first, so a tab is safe to use as the boundary marker.
_BOUNDARY_MARKER = "\t"
_CONTEXT_RADIUS = 16
_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
_CONTEXT_TYPES = ("kinds", "shapes", "wide_shapes", "before", "after", "both")


def validate_annotations(annotated: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null if the row's ``text`` and ``cuts`` are valid for training and scoring."""
    bounds = col("bounds")
    is_ascending = forall(
        transform(bounds, lambda offset, i: (i == 0) | (offset > get(bounds, i - 1))),
        lambda ok: ok,
    )
    reason = (
        when(isnull("text"), "no_text")
        .when(isnull("cuts"), "not_annotated")
        .when(
            (size("cuts") > 0) & ~coalesce(is_ascending, lit(False)),
            "cuts_out_of_order",
        )
        .when(
            _mark_boundaries().rlike(f" {_BOUNDARY_MARKER}|{_BOUNDARY_MARKER} "),
            "cut_beside_white_space",
        )
    )
    return (
        _with_characters(annotated)
        .withColumn("reason", reason)
        .select(*annotated.columns, "reason")
    )


def boundary_scores(scored: DataFrame) -> DataFrame:
    """Compute boundary precision, recall and F1 from ``n_annotated``, ``n_predicted`` and ``n_right``."""
    n_annotated, n_predicted, n_correct = (
        F.sum(name) for name in ("n_annotated", "n_predicted", "n_right")
    )
    return scored.agg(
        try_divide(n_correct, n_predicted).alias("precision"),
        try_divide(n_correct, n_annotated).alias("recall"),
        try_divide(2 * n_correct, n_annotated + n_predicted).alias("f1"),
    )


@dataclass(frozen=True)
class BoundaryTokenizer:
    """A fitted tokenizer. ``counts`` has one ``(context_no, context, n, n_cut)`` row per context seen in training."""

    counts: DataFrame

    @classmethod
    def fit(cls, annotated: DataFrame, path: str) -> BoundaryTokenizer:
        """Fit on valid rows with ``text`` and ``cuts``, then save and return the reloaded model."""
        words = _with_characters(annotated).select(
            explode(split(_mark_boundaries(), " ")).alias("word")
        )
        contexts = _extract_contexts(words.groupBy("word").agg(count("*").alias("n")))
        agg_exprs = F.sum("n").alias("n"), expr("sum(if(is_cut, n, 0)) AS n_cut")
        return cls(
            **save_model(
                path,
                _ARTIFACT_KIND,
                {},
                {"counts": contexts.groupBy("context_no", "context").agg(*agg_exprs)},
            ).tables
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoundaryTokenizer:
        """Load a saved tokenizer."""
        return cls(**load_model(spark, path, _ARTIFACT_KIND).tables)

    def tokenize(self, texts: DataFrame, key: str) -> DataFrame:
        """Return ``(key, tokens, cuts)`` for each non-null ``text``, with tokens unchanged and space-separated."""
        words = texts.select(
            key, posexplode(split("text", WHITE_SPACE)).alias("word_no", "word")
        )
        marked_words = skew_aware_join(
            words,
            materialize(self._cut_words(words.select("word").distinct())),
            ["word"],
            "left",
        )
        ordered_words = sort_array(
            collect_list(struct("word_no", coalesce("marked", "word").alias("marked")))
        )
        marked_texts = marked_words.groupBy(key).agg(
            array_join(ordered_words["marked"], " ").alias("marked")
        )
        marker_positions = array_compact(
            transform(
                split("marked", ""),
                lambda char, pos: when(char == _BOUNDARY_MARKER, pos),
            )
        )
        tokens = trim(regexp_replace("marked", f"[ {_BOUNDARY_MARKER}]+", " "))
        return marked_texts.select(
            key,
            tokens.alias("tokens"),
            transform(marker_positions, lambda pos, i: pos - i).alias("cuts"),
        )

    def _cut_words(self, words: DataFrame) -> DataFrame:
        """Return ``(word, marked)`` for the distinct words with any boundary probability above 0.5."""
        matched_contexts = skew_aware_join(
            _extract_contexts(words), self.counts, ["context_no", "context"]
        )
        count_exprs = [
            expr(
                f"sum(if(context_no = {context_no}, {count_col}, 0)) AS {context_type}_{count_col}"
            )
            for context_no, context_type in enumerate(_CONTEXT_TYPES)
            for count_col in ("n", "n_cut")
        ]

        def build_odds_sql(context_type: str, prior_odds: str) -> str:
            """Build SQL for a context's boundary odds, smoothed with the prior as one pseudo-observation."""
            n_positive = f"{context_type}_n_cut"
            n_negative = f"{context_type}_n - {context_type}_n_cut"
            return f"({n_positive} + {prior_odds} / (1 + {prior_odds})) / ({n_negative} + 1 / (1 + {prior_odds})) AS {context_type}"

        scored = (
            matched_contexts.groupBy("word", "cut")
            .agg(*count_exprs)
            .selectExpr(
                "word",
                "cut",
                build_odds_sql("kinds", "1D"),
                build_odds_sql("shapes", "kinds"),
                build_odds_sql("wide_shapes", "shapes"),
                build_odds_sql("before", "wide_shapes"),
                build_odds_sql("after", "wide_shapes"),
                # Use the side whose log-odds deviate most from the shape-based prior.
                "if(abs(ln(before / wide_shapes)) > abs(ln(after / wide_shapes)), before, after) AS either",
                build_odds_sql("both", "either"),
            )
        )
        boundaries = (
            scored.where("`both` > 1")
            .groupBy("word")
            .agg(sort_array(collect_list("cut")).alias("cuts"))
        )
        return _with_characters(boundaries.withColumn("text", col("word"))).select(
            "word", _mark_boundaries().alias("marked")
        )


def _with_characters(df: DataFrame) -> DataFrame:
    """Precompute ``characters`` and ``bounds`` from ``text`` and ``cuts`` so that splitting takes linear time."""
    characters = split(regexp_replace("text", WHITE_SPACE, " "), "").alias("characters")
    bounds = concat(array(lit(0)), "cuts", array(F.length("text"))).alias("bounds")
    # The generator stops the optimizer from inlining these arrays into the higher-order functions that use them.
    return df.select("*", inline(array(struct(characters, bounds))))


def _mark_boundaries() -> Column:
    """Return the text with a marker inserted at each boundary."""
    bounds = col("bounds")

    def get_segment(i: Column) -> Column:
        return array_join(
            F.slice("characters", bounds[i] + 1, bounds[i + 1] - bounds[i]), ""
        )

    return array_join(
        transform(sequence(lit(0), size("cuts")), get_segment), _BOUNDARY_MARKER
    )


def _extract_contexts(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per interior position and context. ``is_cut`` flags marked boundaries."""
    word_chars = words.repartition(
        get_shuffle_partitions(words.sparkSession)
    ).withColumn("characters", split("word", ""))
    positions = word_chars.select(
        "*", posexplode_outer("characters").alias("cut", "next")
    )
    offset = col("cut")
    radius = lit(_CONTEXT_RADIUS)

    def get_normalized_slice(start: Column, length: Column) -> Column:
        return lower(
            array_join(
                array_remove(F.slice("characters", start, length), _BOUNDARY_MARKER), ""
            )
        )

    left_length = least(offset, 2 * radius)
    context_windows = positions.where(
        (offset > 0) & (col("next") != _BOUNDARY_MARKER)
    ).select(
        *words.columns,
        "cut",
        (get("characters", offset - 1) == _BOUNDARY_MARKER).alias("is_cut"),
        right(
            get_normalized_slice(offset - left_length + 1, left_length), radius
        ).alias("left"),
        left(get_normalized_slice(offset + 1, 2 * radius), radius).alias("right"),
    )
    adjacent_chars = concat(lpad(right("left", lit(2)), 2, " "), rpad("right", 2, " "))
    with_shapes = context_windows.withColumn(
        "wide",
        regexp_replace(
            regexp_replace(adjacent_chars, r"[\p{L}\p{M}]", "a"), r"\p{N}", "0"
        ),
    )
    shapes = substring("wide", 2, 2)
    before = regexp_extract("left", rf"{_ALPHANUMERIC}*.\z", 0)
    after = regexp_extract("right", rf"\A.(?:['’]?{_ALPHANUMERIC})*", 0)
    contexts = array(
        regexp_replace(shapes, "[^a0]", "."),
        shapes,
        "wide",
        concat(shapes, before),
        concat(shapes, after),
        concat_ws(" ", before, after),
    )
    return with_shapes.select(
        *words.columns,
        "cut",
        "is_cut",
        posexplode(contexts).alias("context_no", "context"),
    )
