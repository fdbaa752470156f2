"""Helpers for backfilling a stream from an existing table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pigeonhole.sources.storage import count_files, iter_data_files, exists, write_table
from pigeonhole.sources.tables import SCHEMAS, require_columns, table_path

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_BYTES_PER_STAGED_FILE = 16 << 20


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, folder: str
) -> DataFrame:
    """Read an input table with its declared schema as a stream of multiple micro-batches.

    A table with enough files is streamed in place. Otherwise each file is repartitioned once into the
    job's ``inbox`` staging directory. In both cases, subsequent runs pick up newly added files.
    """
    path, staging_dir = table_path(data_dir, table_name), f"{folder}/inbox/{table_name}"
    require_columns(spark.read.parquet(path), SCHEMAS[table_name], path)
    sampled_file_sizes = [
        size for _, size in islice(iter_data_files(spark, path), MIN_BATCHES)
    ]
    is_first_run = not exists(spark, f"{folder}/checkpoints")
    if exists(spark, staging_dir) or (
        is_first_run and 0 < len(sampled_file_sizes) < MIN_BATCHES
    ):
        files_per_batch = (
            max(sampled_file_sizes, default=0) // _BYTES_PER_STAGED_FILE + 1
        )
        for source_file, _ in iter_data_files(spark, path):
            staged_path = f"{staging_dir}/{uuid.uuid5(uuid.NAMESPACE_URL, source_file)}"
            if not exists(spark, f"{staged_path}/_SUCCESS"):
                df = spark.read.schema(SCHEMAS[table_name]).parquet(source_file)
                write_table(df.repartition(MIN_BATCHES * files_per_batch), staged_path)
        path = f"{staging_dir}/*"
    else:
        # The file count may include a _SUCCESS marker.
        files_per_batch = (count_files(spark, path) - 1) // MIN_BATCHES
    reader = spark.readStream.option(
        "maxFilesPerTrigger", min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    )
    return reader.schema(SCHEMAS[table_name]).parquet(path)


def build_checkpointed_writer(
    df: DataFrame, folder: str, sink_name: str
) -> DataStreamWriter:
    """Build a writer that checkpoints its offsets and state under the job's output directory."""
    return df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoints/{sink_name}"
    )


def build_append_writer(df: DataFrame, folder: str, sink_name: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table with exactly-once semantics."""
    return (
        build_checkpointed_writer(df, folder, sink_name)
        .format("parquet")
        .option("path", f"{folder}/{sink_name}")
    )


def run_until_caught_up(writers: Iterable[DataStreamWriter]) -> None:
    """Run the writers concurrently and block until they have processed all available input."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
