"""Parse corpus files into labelled articles and compute category statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    split_part,
    substring_index,
    when,
)

from pigeonhole.execution import skew_aware_join, explode_pairs
from pigeonhole.functions.text import flatten_lines
from pigeonhole.sources.storage import materialize

TRAINING, TEST = "training", "test"

_CORPUS_PATH_PATTERN = rf"\A({TRAINING}|{TEST})/[^/]+/[^/]+\z"
# Any number of up to 18 digits fits in 64 bits.
_ARTICLE_ID_PATTERN = r"\A[0-9]{1,18}\z"


def inspect_files(files: DataFrame) -> DataFrame:
    """Parse ``split``, ``category`` and ``doc_id`` from each path and add a rejection ``reason``, null if valid."""
    file_name = substring_index("path", "/", -1)
    reason = (
        when(~col("path").rlike(_CORPUS_PATH_PATTERN), "bad_path")
        .when(~file_name.rlike(_ARTICLE_ID_PATTERN), "bad_name")
        .when(isnull("content"), "unreadable")
        .when(~is_valid_utf8(col("content").cast("string")), "bad_encoding")
    )
    return files.withColumns(
        {
            "split": substring_index("path", "/", 1),
            "category": split_part("path", lit("/"), lit(2)),
            "doc_id": when(
                file_name.rlike(_ARTICLE_ID_PATTERN), file_name.try_cast("bigint")
            ),
            "reason": reason,
        }
    )


def get_accepted_files(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(path, split, category, doc_id, text, *extra_cols)`` per valid file, with text flattened to one line."""
    text = flatten_lines(col("content").cast("string")).alias("text")
    return (
        inspect_files(files)
        .where("reason IS NULL")
        .select("path", "split", "category", "doc_id", text, *extra_cols)
    )


def get_rejected_files(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(path, reason, *extra_cols)`` for each file excluded by ``get_accepted_files``."""
    return (
        inspect_files(files)
        .where("reason IS NOT NULL")
        .select("path", "reason", *extra_cols)
    )


def filter_to_training_categories(files: DataFrame) -> DataFrame:
    """Keep files from either split whose category has a training folder, including unreadable files."""
    corpus_files = inspect_files(
        files.where(col("path").rlike(_CORPUS_PATH_PATTERN))
    ).drop("reason")
    training_categories = (
        corpus_files.where(col("split") == TRAINING).select("category").distinct()
    )
    return skew_aware_join(
        corpus_files, materialize(training_categories), ["category"], "left_semi"
    )


def deduplicate_articles(texts: DataFrame) -> DataFrame:
    """Deduplicate by split and ID, collecting sorted ``categories`` and keeping the text with the greatest path."""
    return texts.groupBy("split", "doc_id").agg(
        sort_array(collect_set("category")).alias("categories"),
        max_by("text", "path").alias("text"),
    )


def concat_categories(articles: DataFrame) -> DataFrame:
    """Concatenate each article's categories into one comma-separated class and add ``n_categories``."""
    return articles.select(
        "split",
        "doc_id",
        array_join("categories", ",").alias("categories"),
        size("categories").alias("n_categories"),
        "text",
    )


def in_split(rows: DataFrame, split: str) -> DataFrame:
    """Filter rows to the ``TRAINING`` or ``TEST`` split."""
    return rows.where(col("split") == split)


def filter_labelled(articles: DataFrame) -> DataFrame:
    """Keep the rows usable for training: those with a non-null category and text."""
    return articles.where("category IS NOT NULL AND text IS NOT NULL")


def find_incomplete_articles(articles: DataFrame) -> DataFrame:
    """Return the rows excluded by ``filter_labelled``, with a rejection ``reason``."""
    reason = when(isnull("text"), "no_text").when(isnull("category"), "no_category")
    return articles.withColumn("reason", reason).where(
        "category IS NULL OR text IS NULL"
    )


def compute_split_sizes(documents: DataFrame) -> DataFrame:
    """Compute each category's row count per split, share of all rows, and article counts in either and both splits."""
    per_article = (
        documents.where(col("split").isin(TRAINING, TEST))
        .groupBy("category", "doc_id")
        .agg(
            count_if(col("split") == TRAINING).alias("n_training"),
            count("*").alias("n_rows"),
        )
    )
    sizes = per_article.groupBy("category").agg(
        F.sum("n_training").alias("n_training"),
        expr("sum(n_rows - n_training) AS n_test"),
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_articles"),
        expr("count_if(n_training BETWEEN 1 AND n_rows - 1) AS n_in_both"),
    )
    sizes = materialize(sizes)
    share = col("n_rows") / sizes.agg(F.sum("n_rows")).scalar()
    return sizes.select(
        "category",
        "n_training",
        "n_test",
        "n_rows",
        share.alias("share"),
        "n_articles",
        "n_in_both",
    )


def compute_category_overlap(article_categories: DataFrame) -> DataFrame:
    """Compute the shared article count, category totals and Jaccard index for each co-occurring category pair.

    Articles are pre-aggregated by distinct category set, so pairs are generated once per set
    rather than once per article.
    """
    per_article = article_categories.where("category IS NOT NULL").groupBy("doc_id")
    category_sets = per_article.agg(
        sort_array(collect_set("category")).alias("categories")
    )
    set_counts = materialize(
        category_sets.groupBy("categories").agg(count("*").alias("n"))
    )
    totals = (
        set_counts.select(explode("categories").alias("category"), "n")
        .groupBy("category")
        .agg(F.sum("n"))
    )
    pairs = (
        explode_pairs(set_counts, "categories", rebalance=True)
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_both"))
    )
    pairs_with_totals = pairs.join(totals.toDF("a", "n_a"), "a").join(
        totals.toDF("b", "n_b"), "b"
    )
    return pairs_with_totals.selectExpr(
        "a", "b", "n_both", "n_a", "n_b", "n_both / (n_a + n_b - n_both) AS jaccard"
    )
