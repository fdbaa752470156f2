"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. All but the last preserve their input columns.
See the operators' docstrings for how edge-case rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pigeonhole.llm import jobs, language_id, mixing, simhash, suffix_dedup
from pigeonhole.llm.documents import unwrap_rows, wrap_rows
from pigeonhole.session import build_session
from pigeonhole.sources.storage import create_scratch_folder, short_lived_shuffles
from pigeonhole.sources.tables import table_path


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents whose language can't be identified."""
    return language_id.filter_identified_languages(
        docs, language_id.fit_frequencies(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the smallest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove substrings that already occur in earlier documents, and drop documents left blank as a result.

    If an ``n_chars`` column exists, it is recomputed for the modified texts.
    """
    deduped = suffix_dedup.remove_repeated_strings(
        wrap_rows(docs, "doc_id", "text"), jobs.MIN_REPEAT_BYTES
    )
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("kept_text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return unwrap_rows(
        deduped.where((col("n_removed") == 0) | col("kept_text").rlike(r"\S")).select(
            row.alias("row")
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sort the documents in curriculum order, repeating each as often as the data mix requires."""
    return mixing.order_for_training(
        docs, jobs.plan_data_mix(docs), position_column=None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each chunk of each row, including repeated rows, to a position in a sequence of its curriculum phase."""
    return jobs.plan_sequences(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each stage's output as Parquet under ``out_dir``.

    Existing output is never overwritten. If ``out_dir`` is omitted, output goes to a scratch directory that
    exists for the lifetime of the application.
    """
    base_dir = out_dir or create_scratch_folder(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            stage(spark, docs, data_dir).write.parquet(f"{base_dir}/{name}")
            docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def write_sequences(spark: SparkSession, out_dir: str) -> DataFrame:
    """Materialize the sequence plan under ``out_dir`` as token ids in a new ``sequences`` subdirectory."""
    mixed_docs, plan = (
        spark.read.parquet(f"{out_dir}/{name}") for name, _ in STAGES[-2:]
    )
    jobs.materialize_sequences(mixed_docs, plan).write.parquet(f"{out_dir}/sequences")
    return spark.read.parquet(f"{out_dir}/sequences")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="new folder for the result of each stage, and the sequences",
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    options = parser.parse_args()
    spark = build_session(options.master)
    run(spark, options.data, options.out)
    write_sequences(spark, options.out)


if __name__ == "__main__":
    main()
