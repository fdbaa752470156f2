"""Filtered views of the input tables, shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pigeonhole.execution import repartition_if_small
from pigeonhole.operators.corpus import in_split, filter_labelled
from pigeonhole.operators.vectors import filter_valid_vectors
from pigeonhole.sources.tables import read_table


def read_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles with non-null text, including unlabelled ones."""
    return read_table(spark, data_dir, "articles").where("text IS NOT NULL")


def read_labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles with non-null category and text."""
    return filter_labelled(read_table(spark, data_dir, "articles"))


def read_labelled_vectors(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read the term vectors that pass validation, optionally filtered to one split."""
    vectors = read_table(spark, data_dir, "term_vectors")
    return repartition_if_small(
        filter_valid_vectors(in_split(vectors, split) if split else vectors)
    )
