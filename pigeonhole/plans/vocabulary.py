"""Jobs that analyze the words and tokens in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8

from pigeonhole.execution import repartition_if_small
from pigeonhole.functions import text
from pigeonhole.operators import vocabulary
from pigeonhole.operators.corpus import filter_to_training_categories
from pigeonhole.operators.featurizer import tokenize
from pigeonhole.plans.inputs import read_article_texts, read_labelled_articles
from pigeonhole.sources.lexicons import Lexicon
from pigeonhole.sources.tables import read_table


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each article, collapse repeated spaces and replace the listed punctuation with spaces.

    This is the first stage of text cleaning, useful for checking a punctuation list. Spaces that replace
    punctuation are not collapsed.
    """
    punctuation = Lexicon.from_lines(read_table(spark, data_dir, "lexicon_lines")).marks
    articles = repartition_if_small(read_table(spark, data_dir, "articles"))
    return articles.select(
        "row_id", text.strip_punctuation(col("text"), punctuation).alias("stripped")
    )


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's token counts and non-stop-word tokens, as produced by the featurizer.

    Punctuation stays attached, and two consecutive spaces produce an empty token that is included in the counts.
    """
    return tokenize(
        repartition_if_small(read_article_texts(spark, data_dir))
    ).selectExpr(
        "row_id",
        "size(all_tokens) AS n_tokens",
        "size(tokens) AS n_kept",
        "array_join(tokens, ' ') AS kept",
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each lowercased word in the articles.

    Text is split on any Unicode whitespace. Stop words and duplicate articles are included.
    """
    return vocabulary.count_words(
        repartition_if_small(read_article_texts(spark, data_dir))
    )


def vocabulary_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words in the files of the training categories, and derive the feature budget.

    The budget, 30% of the vocabulary, is a guide to how many features to select. Returns exactly one row;
    unreadable files are counted only in ``n_skipped``.
    """
    files = filter_to_training_categories(read_table(spark, data_dir, "corpus_files"))
    texts = files.select(try_validate_utf8(col("content").cast("string")).alias("text"))
    return vocabulary.summarize_vocabulary(repartition_if_small(texts))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per category and for the whole corpus, to set feature budgets cheaply.

    ``n_words`` is exact. The size estimates have a standard error below 1%.
    """
    return vocabulary.estimate_vocabulary_sizes(
        repartition_if_small(read_labelled_articles(spark, data_dir))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop-word candidates (words making up at least 0.1% of the corpus) using approximate counts.

    The error in ``n`` is at most 0.01% of ``n_words``, so words just below the threshold may also appear.
    """
    return vocabulary.estimate_frequent_words(
        repartition_if_small(read_article_texts(spark, data_dir))
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hash buckets with colliding tokens, and the most frequent token's share of each.

    A classifier can't distinguish colliding tokens, which matters most where ``top_share`` is low.
    """
    return vocabulary.find_hash_collisions(
        repartition_if_small(read_labelled_articles(spark, data_dir))
    )


def category_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty tokens with the highest total TF-IDF in each category.

    Tokens that occur in only one document are excluded, and ties are broken by code point order.
    """
    return vocabulary.top_tokens_per_category(
        repartition_if_small(read_labelled_articles(spark, data_dir))
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's out-of-vocabulary rate: the share of test tokens that never occur in training.

    Models can't learn weights for unseen tokens, so a high ``unseen_share`` helps explain a category's poor scores.
    """
    return vocabulary.count_unseen_test_tokens(
        repartition_if_small(read_labelled_articles(spark, data_dir))
    )
