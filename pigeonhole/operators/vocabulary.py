"""Word and token statistics for a corpus.

Word frequencies are extremely skewed, so every operator here aggregates before joining. Each word
is then shuffled once per task rather than once per occurrence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    posexplode_outer,
    rint,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
)

from pigeonhole.functions.text import words
from pigeonhole.operators.corpus import TEST, TRAINING
from pigeonhole.operators.featurizer import MIN_DOC_FREQ, idf, tokenize, with_feature
from pigeonhole.sources.storage import materialize

# Fraction of the vocabulary to keep as features.
BUDGET_SHARE = 0.3
# 2^15 registers give a relative standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
_TASKS_PER_SKETCH_MERGE = 512
# Give each document exactly one empty sentinel token, so counting tokens also counts documents.
_WITH_ONE_EMPTY_TOKEN = "array_append(array_remove(tokens, ''), '')"


def feature_budget(vocab_size: Column, share: float = BUDGET_SHARE) -> Column:
    """Return the unrounded number of features to keep for a given vocabulary size."""
    return (vocab_size * share).alias("budget")


def count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each lowercased word, returning ``(term, n)``."""
    return _explode_words(texts).groupBy("term").agg(count("*").alias("n"))


def summarize_vocabulary(texts: DataFrame, share: float = BUDGET_SHARE) -> DataFrame:
    """Summarize the vocabulary in a single pass.

    Returns one row with the counts of read texts, skipped (null) texts, words and distinct words, plus the
    feature budget.
    """
    exploded = texts.select(
        isnull("text").alias("skipped"), posexplode_outer(words(col("text")))
    )
    word_counts = exploded.groupBy("col").agg(
        expr("count_if(coalesce(pos, 0) = 0 AND NOT skipped) AS n_files"),
        expr("count_if(skipped) AS n_skipped"),
        expr("count(col) AS n_words"),
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_files", "n_skipped", "n_words")
    ]
    return word_counts.agg(
        *totals, count("col").alias("vocab_size"), feature_budget(count("col"), share)
    )


def estimate_vocabulary_sizes(documents: DataFrame) -> DataFrame:
    """Estimate distinct word counts per category and overall with HyperLogLog sketches, without shuffling words."""
    occurrences = documents.select(
        "category", explode_outer(words(col("text"))).alias("term")
    )
    sketches = materialize(
        occurrences.groupBy("category").agg(
            count("term").alias("n_words"),
            hll_sketch_agg("term", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    total_size = sketches.agg(hll_sketch_estimate(hll_union_agg("sketch"))).scalar()
    sizes = sketches.select(
        "category",
        "n_words",
        hll_sketch_estimate("sketch").alias("vocab_size"),
        total_size.alias("corpus_vocab_size"),
    )
    return sizes.select("*", feature_budget(col("corpus_vocab_size")))


def estimate_frequent_words(
    texts: DataFrame, min_share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find the words with a relative frequency of at least ``min_share``, using fixed-size sketches.

    Returns ``(term, n, n_words)``. Counts are accurate to within ``error * n_words``, and no word below
    ``min_share - 2 * error`` is reported.
    """
    share_lower_bound = min_share - 2 * error
    if share_lower_bound <= 0:
        raise ValueError("min_share must be more than twice the error.")
    # The count error of a frequent-items sketch with m counters is at most 3.5 / m of its input size.
    n_counters = math.ceil(3.5 / error)
    top_k = math.ceil(1 / share_lower_bound)
    merge_group = floor(spark_partition_id() / _TASKS_PER_SKETCH_MERGE)
    sketches = (
        _explode_words(texts)
        .withColumn("merge_no", merge_group)
        .groupBy("merge_no")
        .agg(
            expr(f"approx_top_k_accumulate(term, {n_counters}) AS sketch"),
            count("*").alias("n_words"),
        )
    )
    # Combining zero sketches raises an error. Grouping by a constant key makes tasks with no input a no-op.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n_words").alias("n_words"),
    )
    top_words = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (term, n)", "n_words"
    )
    return top_words.where(col("n") >= col("n_words") * (min_share - error))


def find_hash_collisions(documents: DataFrame) -> DataFrame:
    """Return the hash buckets with multiple tokens, each with its most frequent token and that token's share."""
    token_counts = (
        _explode_tokens(documents).groupBy("token").agg(count("*").alias("n"))
    )
    buckets = (
        with_feature(token_counts)
        .groupBy("feature")
        .agg(
            count("*").alias("n_tokens"),
            F.sum("n").alias("n_occurrences"),
            _most_frequent("token").alias("top_token"),
            (F.max("n") / F.sum("n")).alias("top_share"),
        )
    )
    return buckets.where("n_tokens > 1")


def map_features_to_tokens(
    documents: DataFrame, selected_features: DataFrame
) -> DataFrame:
    """Map one feature selection's ``(feature, rank)`` rows to tokens, each with its most frequent category."""
    token_counts = (
        _explode_tokens(documents, "category")
        .groupBy("token", "category")
        .agg(count("*").alias("n"))
    )
    # Safe to broadcast: a feature selection has at most one row per hash bucket.
    matched = with_feature(token_counts).join(
        broadcast(selected_features.select("feature", "rank")), "feature"
    )
    return matched.groupBy("token", "feature", "rank").agg(
        F.sum("n").alias("n"), _most_frequent("category").alias("top_category")
    )


def top_tokens_per_category(documents: DataFrame, top_k: int = 20) -> DataFrame:
    """Return the ``top_k`` non-empty tokens per category by total TF-IDF, without feature hashing."""
    tokenized = tokenize(documents).selectExpr(
        "category", f"{_WITH_ONE_EMPTY_TOKEN} AS tokens"
    )
    # Append the distinct tokens to each array to compute term and document frequencies in a single pass.
    exploded = tokenized.selectExpr(
        "category",
        "size(tokens) AS length",
        "posexplode(concat(tokens, array_distinct(tokens)))",
    )
    counts = materialize(
        exploded.groupBy("category", col("col").alias("token")).agg(
            expr("count_if(pos < length) AS n"),
            expr("count_if(pos >= length) AS n_documents"),
        )
    )
    n_documents = counts.where("token = ''").agg(F.sum("n_documents")).scalar()
    doc_freqs = (
        counts.where("token != ''")
        .groupBy("token")
        .agg(F.sum("n_documents").alias("doc_freq"))
    )
    frequent_tokens = counts.join(
        doc_freqs.where(col("doc_freq") >= MIN_DOC_FREQ), "token"
    )
    scored = frequent_tokens.withColumn(
        "score", col("n") * idf(col("doc_freq"), n_documents)
    )
    quantized_score = rint(col("score") * 1e6)
    # Spark also applies the rank limit before the shuffle, so a large category isn't sorted in a single task.
    rank = row_number().over(
        Window.partitionBy("category").orderBy(quantized_score.desc(), "token")
    )
    return scored.select("category", rank.alias("rank"), "token", "n", "score").where(
        col("rank") <= top_k
    )


def count_unseen_test_tokens(documents: DataFrame) -> DataFrame:
    """Count the non-empty test tokens per category that are missing from the training vocabulary."""
    # Null out the category of training rows so they aggregate to one row per token.
    occurrences = tokenize(
        documents.where(col("split").isin(TRAINING, TEST))
    ).selectExpr(
        f"if(split = '{TEST}', category, NULL) AS category",
        f"explode({_WITH_ONE_EMPTY_TOKEN}) AS token",
    )
    counts = occurrences.groupBy("token", "category").agg(count("*").alias("n"))
    in_training = bool_or(isnull("category")).over(Window.partitionBy("token"))
    test_counts = counts.withColumn(
        "unseen", ~in_training & (col("token") != "")
    ).where("category IS NOT NULL")
    coverage = test_counts.groupBy("category").agg(
        expr("sum(if(token = '', n, 0)) AS n_rows"),
        expr("sum(if(token = '', 0, n)) AS n_tokens"),
        expr("sum(if(unseen, n, 0)) AS n_unseen"),
        expr("count_if(unseen) AS n_unseen_distinct"),
    )
    return coverage.withColumn("unseen_share", try_divide("n_unseen", "n_tokens"))


def _explode_words(texts: DataFrame) -> DataFrame:
    return texts.select(explode(words(col("text"))).alias("term"))


def _explode_tokens(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per token. ``explode_outer`` stops Spark from tokenizing twice to filter out empty arrays."""
    return (
        tokenize(documents)
        .select(*keep_columns, explode_outer("tokens").alias("token"))
        .where("token IS NOT NULL")
    )


def _most_frequent(column: str) -> Column:
    """Return the value of ``column`` with the largest ``n``, breaking ties by ascending code point order."""
    return F.min(struct(-col("n"), column))[column]
