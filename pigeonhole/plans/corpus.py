"""Jobs that import, clean, profile and update the corpus."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from pigeonhole.execution import run_concurrently, repartition_if_small
from pigeonhole.functions.text import strip_punctuation
from pigeonhole.operators import corpus
from pigeonhole.operators.cleaning import clean_texts
from pigeonhole.operators.corpus_store import (
    CorpusStore,
    StoredFrequencies,
    find_invalid_changes,
)
from pigeonhole.operators.featurizer import idf
from pigeonhole.operators.learned_tokenizer import LearnedTokenizer
from pigeonhole.plans.outputs import write_with_quarantine
from pigeonhole.sources.file_tree import read_file_tree, write_file_tree
from pigeonhole.sources.lexicons import Lexicon
from pigeonhole.sources.storage import (
    resolve_output_folder,
    create_scratch_folder,
    scratch_tables,
    write_table,
)
from pigeonhole.sources.tables import read_table

log = logging.getLogger(__name__)


def _write_import(
    rows: DataFrame, files: DataFrame, folder: str, table_name: str
) -> DataFrame:
    """Write the imported rows to a table partitioned by split, and quarantine the rejected files."""
    return write_with_quarantine(
        rows, corpus.get_rejected_files(files), folder, table_name, ["split"]
    )


def corpus_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the corpus files into a table of labelled text, quarantining invalid files.

    A file is accepted if its path matches ``training|test/CATEGORY/ID`` and its content is valid UTF-8. Each file
    becomes one row, so an article stored twice yields two rows. Writes ``texts``, partitioned by split, and
    ``quarantine``.
    """
    files = read_table(spark, data_dir, "corpus_files")
    folder = resolve_output_folder(spark, out_dir, "corpus_import")
    return _write_import(corpus.get_accepted_files(files), files, folder, "texts")


def import_folders(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Import a ``SPLIT/CATEGORY/ID`` directory tree, opening each of its many small files only once."""
    with scratch_tables(spark) as materialize:
        files = materialize(read_file_tree(spark, root))
        files_with_size = files.withColumn("n_bytes", length("content").cast("bigint"))
        return _write_import(
            corpus.get_accepted_files(files_with_size, "n_bytes"),
            files,
            folder,
            "texts",
        )


def corpus_folder_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack the corpus into a directory tree and import it from the file system.

    This is the code path for corpora stored as directories. Returns the same rows as ``corpus_import`` plus
    ``n_bytes``, excluding empty files and names that a file system might alter.
    """
    root = f"{create_scratch_folder(spark)}/tree"
    log.info(
        "Unpacked %d files into %s",
        write_file_tree(read_table(spark, data_dir, "corpus_files"), root),
        root,
    )
    texts = import_folders(
        spark, root, resolve_output_folder(spark, out_dir, "corpus_folder_scan")
    )
    return texts.select("path", "split", "category", "doc_id", "n_bytes", "text")


def multilabel_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import articles deduplicated by split and id, concatenating each article's categories into one class.

    ``categories`` is sorted and comma-separated. If duplicates differ, the text comes from the path that sorts
    last. Writes ``articles``, partitioned by split and sorted by id, and ``quarantine``.
    """
    files = read_table(spark, data_dir, "corpus_files")
    articles = corpus.concat_categories(
        corpus.deduplicate_articles(corpus.get_accepted_files(files))
    )
    folder = resolve_output_folder(spark, out_dir, "multilabel_import")
    return _write_import(articles.orderBy("split", "doc_id"), files, folder, "articles")


def clean_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the corpus, lowercasing the text and removing the listed punctuation and stop words.

    Both lists are read from ``lexicon_lines`` on each run. Punctuation is replaced with spaces first, so each part
    of a contraction is checked against the stop words. Writes ``clean_texts``, partitioned by split, and
    ``quarantine``.
    """
    files = read_table(spark, data_dir, "corpus_files")
    lexicon = Lexicon.from_lines(read_table(spark, data_dir, "lexicon_lines"))
    cleaned = clean_texts(
        corpus.get_accepted_files(repartition_if_small(files)), lexicon, "path"
    )
    folder = resolve_output_folder(spark, out_dir, "clean_corpus")
    return _write_import(
        cleaned.withColumnRenamed("text", "clean_text"), files, folder, "clean_texts"
    )


def clean_with_learned_tokenizer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the corpus like ``clean_corpus``, but fit and save a tokenizer and use it to split the text.

    Otherwise, symbols missing from the punctuation list stay attached to words and prevent stop word matches.
    """
    files = read_table(spark, data_dir, "corpus_files")
    lexicon = Lexicon.from_lines(read_table(spark, data_dir, "lexicon_lines"))
    folder = resolve_output_folder(spark, out_dir, "clean_with_learned_tokenizer")
    texts = corpus.get_accepted_files(repartition_if_small(files))
    stripped_texts = texts.select(
        strip_punctuation(col("text"), lexicon.marks).alias("text")
    )
    tokenizer = LearnedTokenizer.fit(stripped_texts, f"{folder}/models/tokenizer")
    cleaned = clean_texts(texts, lexicon, "path", tokenizer.tokenize)
    return _write_import(
        cleaned.withColumnRenamed("text", "clean_text"), files, folder, "clean_texts"
    )


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files of every category that has a training directory, without reading their content.

    The vocabulary budget is computed from these files. ``doc_id`` is null if the file name is not a valid id.
    """
    files = corpus.filter_to_training_categories(
        read_table(spark, data_dir, "corpus_files")
    )
    return files.select("path", "split", "category", "doc_id")


def corpus_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each corpus file that cannot be imported, with its rejection reason.

    The reason is the first of ``bad_path``, ``bad_name``, ``unreadable`` and ``bad_encoding`` that applies.
    """
    return corpus.get_rejected_files(read_table(spark, data_dir, "corpus_files"))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each category in the training split, the test split and both combined.

    Use this to find categories too small to train or evaluate on. ``n_in_both`` counts the articles that leak
    between splits.
    """
    return corpus.compute_split_sizes(
        corpus.filter_labelled(read_table(spark, data_dir, "articles"))
    )


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs that share articles, where a single-label prediction cannot match both.

    Returns one row per pair ``a`` < ``b``, with the shared and per-category article counts and the Jaccard index.
    """
    return corpus.compute_category_overlap(read_table(spark, data_dir, "articles"))


def init_corpus_store(spark: SparkSession, data_dir: str, folder: str) -> CorpusStore:
    """Initialize the corpus store from the labelled articles, as the target for later merges."""
    store = CorpusStore(spark, f"{folder}/corpus")
    store.start(corpus.filter_labelled(read_table(spark, data_dir, "articles")))
    return store


def merge_changes(store: CorpusStore, changes: DataFrame, folder: str) -> None:
    """Merge valid changes into the corpus store and quarantine invalid ones. This operation is idempotent."""
    run_concurrently(
        lambda: store.merge(changes),
        lambda: write_table(find_invalid_changes(changes), f"{folder}/quarantine"),
        spark=changes.sparkSession,
    )


def corpus_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize the corpus store, apply updates, inserts and deletes, and return the merged corpus.

    The latest valid change per key is applied, with ties broken by the highest ``change_id``. Writes the store to
    ``corpus`` and invalid changes to ``quarantine``.
    """
    folder = resolve_output_folder(spark, out_dir, "corpus_upsert")
    store = init_corpus_store(spark, data_dir, folder)
    merge_changes(store, read_table(spark, data_dir, "article_changes"), folder)
    return store.read()


def idf_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored document frequencies from the changed texts and return the new IDF weights.

    Returns one row per feature, with ``df_before`` and ``df_after``. The values match those of a full refit.
    """
    folder = resolve_output_folder(spark, out_dir, "idf_refresh")
    store = init_corpus_store(spark, data_dir, folder)
    before = StoredFrequencies.count(store, f"{folder}/frequencies")
    merge_changes(store, read_table(spark, data_dir, "article_changes"), folder)
    after = StoredFrequencies.refresh(store, f"{folder}/frequencies")
    old = before.frequencies.toDF("feature", "df_before")
    new = after.frequencies.toDF("feature", "df_after")
    return (
        old.join(new, "feature", "full")
        .fillna(0)
        .withColumn("idf", idf(col("df_after"), after.n_documents))
    )
