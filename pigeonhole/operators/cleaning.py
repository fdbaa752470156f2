"""Text cleaning: lowercase, replace punctuation with spaces, tokenize and remove stop words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from pigeonhole.execution import skew_aware_join
from pigeonhole.functions.text import (
    escape_char_class,
    split_on_delimiters,
    strip_punctuation,
)
from pigeonhole.sources.lexicons import (
    PUNCTUATION,
    STOP_WORDS,
    Lexicon,
    parse_list_entries,
)
from pigeonhole.sources.storage import materialize

MAX_INLINE_STOP_WORDS = 20_000


def clean_texts(
    texts: DataFrame,
    lexicon: Lexicon,
    key: str,
    tokenize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace each non-null ``text`` with its cleaned tokens, space-separated and in their original order.

    ``tokenize`` runs after punctuation is stripped; the default splits on whitespace. A stop word list too
    large to serialize with each task is applied with an anti join, which requires ``key`` to be unique.
    """
    if tokenize:
        words = tokenize(strip_punctuation(col("text"), lexicon.marks))
    else:
        words = split_on_delimiters(lower("text"), lexicon.marks)
    inline_stop_words = [
        row.word for row in lexicon.stop_words.take(MAX_INLINE_STOP_WORDS + 1)
    ]
    if len(inline_stop_words) <= MAX_INLINE_STOP_WORDS:
        remover = StopWordsRemover(
            inputCol="words",
            outputCol="kept",
            stopWords=inline_stop_words,
            caseSensitive=True,
            locale="en_US",
        )
        filtered = remover.transform(texts.withColumn("words", words))
    else:
        filtered = texts.join(
            _remove_stop_words_by_join(texts, words, lexicon.stop_words, key),
            key,
            "left",
        )
    return filtered.withColumn("text", concat_ws(" ", "kept")).select(*texts.columns)


def entry_usage(texts: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """Count source lines, removed occurrences and affected files per distinct entry in ``(list_name, line)`` rows.

    Returns ``(list_name, entry, n_lines, n_removed, n_files)``, counting each row of ``texts`` as one file.
    """
    join_keys = ["list_name", "entry"]
    punctuation = Lexicon.from_lines(lexicon_lines).marks
    text = lower("text")
    entries = materialize(
        parse_list_entries(lexicon_lines)
        .groupBy(join_keys)
        .agg(count("*").cast("int").alias("n_lines"))
    )
    punctuation_matches = (
        regexp_extract_all(text, lit(f"[{escape_char_class(punctuation)}]"), 0)
        if punctuation
        else array()
    )
    candidates_by_list = create_map(
        lit(STOP_WORDS),
        split_on_delimiters(text, punctuation),
        lit(PUNCTUATION),
        punctuation_matches,
    )
    candidates = texts.select(explode(candidates_by_list).alias("list_name", "found"))
    # Stack a deduplicated copy of each text's candidates to count occurrences and files in one aggregation.
    stacked = candidates.selectExpr(
        "list_name",
        "stack(2, false, found, true, array_distinct(found)) AS (per_file, listed)",
    )
    removed = skew_aware_join(
        stacked.selectExpr("list_name", "per_file", "explode(listed) AS entry"),
        entries,
        join_keys,
        "left_semi",
    )
    count_exprs = expr("count_if(NOT per_file) AS n_removed"), expr(
        "count_if(per_file) AS n_files"
    )
    return entries.join(
        removed.groupBy(join_keys).agg(*count_exprs), join_keys, "left"
    ).fillna(0)


def _remove_stop_words_by_join(
    texts: DataFrame, words: Column, stop_words: DataFrame, key: str
) -> DataFrame:
    exploded = texts.select(key, posexplode(words).alias("place", "word"))
    filtered = skew_aware_join(exploded, materialize(stop_words), ["word"], "left_anti")
    return filtered.groupBy(key).agg(
        sort_array(collect_list(struct("place", "word")))["word"].alias("kept")
    )
