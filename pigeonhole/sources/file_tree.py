"""Read and write directory trees of small files, such as a corpus or previous run results, as DataFrames."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit
from pyspark.sql.pandas.types import from_arrow_schema

from pigeonhole.execution import get_shuffle_partitions, repartition_if_small
from pigeonhole.sources.storage import list_names, materialize, qualify_path

# A file or folder name that every file system stores unchanged and that no reader treats as hidden.
_PORTABLE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9 .~-]{0,99}"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20


def read_file_tree(
    spark: SparkSession, root: str, path_filter: Column | None = None
) -> DataFrame:
    """Recursively read the files under ``root`` as ``(path, content, modified_at)`` rows with relative paths.

    Spark's file sources would hold the whole listing on the driver, and skip empty files and names
    that start with ``.`` or ``_``. Instead, the executors list the folders breadth-first, and the files
    are then repartitioned evenly regardless of folder. Unreadable files have null content.
    If ``path_filter`` is given, only files whose ``path`` satisfies it are opened.
    """
    system, base = _resolve_file_system(spark, root)
    if system.get_file_info(base).type != FileType.Directory:
        raise FileNotFoundError(f"There is no folder {root}.")
    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    listings = []
    while not listings or not listings[-1].where("is_folder").isEmpty():
        listings.append(
            materialize(
                folders.mapInArrow(
                    partial(_list_entries, system, base),
                    from_arrow_schema(_ENTRY_SCHEMA),
                )
            )
        )
        folders = (
            listings[-1]
            .where("is_folder")
            .select("path")
            .repartition(get_shuffle_partitions(spark))
        )
    files = reduce(DataFrame.union, listings).where("NOT is_folder")
    repartitioned_df = (
        files if path_filter is None else files.where(path_filter)
    ).repartition(get_shuffle_partitions(spark))
    return repartitioned_df.mapInArrow(
        partial(_read_files, system, base),
        "path string, content binary, modified_at timestamp",
    )


def _resolve_file_system(spark: SparkSession, root: str) -> tuple[FileSystem, str]:
    uri = quote(qualify_path(spark, root), safe="/:@")
    system, base = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return system, base.rstrip("/")


def _list_entries(
    system: FileSystem, base: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folders = (
        posixpath.join(base, path)
        for batch in batches
        for path in batch["path"].to_pylist()
    )
    all_entries = (
        entry
        for folder in folders
        for entry in system.get_file_info(FileSelector(folder.rstrip("/")))
    )
    for entries in batched(all_entries, _ENTRIES_PER_BATCH):
        rows = [
            (entry.path[len(base) + 1 :], entry.type == FileType.Directory, entry.mtime)
            for entry in entries
        ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_ENTRY_SCHEMA)


def _read_files(
    system: FileSystem, base: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, n_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            contents.append(_read_file_bytes(system, f"{base}/{path}"))
            n_bytes += len(contents[-1] or b"")
            if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                files = batch[end - len(contents) : end]
                yield files.set_column(1, "content", pa.array(contents, pa.binary()))
                contents, n_bytes = [], 0


def _read_file_bytes(system: FileSystem, path: str) -> bytes | None:
    """Return the file's bytes, or None if it is missing or access is denied.

    Other errors, such as a lost connection, may be transient, so they fail the task and Spark retries it.
    """
    try:
        with system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return None


def write_file_tree(files: DataFrame, root: str) -> int:
    """Write ``(path, content)`` rows as files in a new folder from the executors, and return the file count.

    Rows are skipped if their content is empty or their path isn't exactly three portable segments, so nothing
    can be written outside the root. Task retries are idempotent: they write the same bytes to the same files.
    """
    spark = files.sparkSession
    if list_names(spark, root):
        raise FileExistsError(f"Cannot unpack into {root}: it is not empty.")
    system, base = _resolve_file_system(spark, root)
    system.create_dir(base)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            for folder in set(map(posixpath.dirname, paths)):
                system.create_dir(f"{base}/{folder}")
            for path, content in zip(paths, batch["content"]):
                with system.open_output_stream(
                    f"{base}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"n_files": [len(paths)]})

    is_portable = col("path").rlike(
        rf"\A{_PORTABLE_NAME_PATTERN}/{_PORTABLE_NAME_PATTERN}/{_PORTABLE_NAME_PATTERN}\z"
    )
    valid_df = files.where(is_portable & (length("content") > 0)).select(
        "path", "content"
    )
    return (
        repartition_if_small(valid_df)
        .mapInArrow(write_partition, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )
