"""Storage utilities for output directories, scratch tables and versioned data.

All data is stored on a file system shared by the executors, so it survives executor loss.
"""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the path and size of each data file in a table."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if not status.getPath().getName().startswith(("_", ".")):
            child_path = status.getPath().toString()
            yield from (
                iter_data_files(spark, child_path)
                if status.isDirectory()
                else [(child_path, status.getLen())]
            )


def count_files(spark: SparkSession, path: str) -> int:
    """Return the number of files at or under a path, from the file system's content summary."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def count_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a manifest or a marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pigeonhole-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a unique path under the shared root."""
    folder = (
        out_dir or f"{get_shared_root(spark)}/pigeonhole/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory for intermediate data that is deleted when the application exits."""
    path = f"{get_shared_root(spark)}/pigeonhole/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write rows as Parquet, overwriting existing output, and return them read back from the files.

    Partition columns must not contain nulls: partition paths can't distinguish null from the empty string.
    """
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        stored_df.fillna("", list(partition_by)).select(*rows.columns)
        if partition_by
        else stored_df
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to a scratch table to compute them once and truncate their lineage."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", partition_by
    )


class ScratchTables:
    """Context manager that provides a function like :func:`materialize` and deletes its tables on exit.

    The tables are deleted only when the ``with`` block ends or, failing that, when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark)

    def __enter__(self) -> Callable[..., DataFrame]:
        return lambda rows, **options: write_table(
            rows, f"{self._folder}/{uuid.uuid4().hex}", **options
        )

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


def scratch_tables(spark: SparkSession) -> ScratchTables:
    """Return a :class:`ScratchTables` context manager backed by a new scratch directory."""
    return ScratchTables(spark)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each action's shuffle files as soon as the action completes.

    Useful for steps that materialize their output: peak shuffle disk usage is that of the largest step, not the sum.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@dataclass(frozen=True)
class Version:
    """A committed version in a :class:`VersionStore`."""

    number: int
    path: str
    manifest: dict[str, Any]


@dataclass(frozen=True)
class VersionStore:
    """Single-writer store of numbered version directories that become visible only on commit.

    An interrupted job leaves an uncommitted directory that readers skip, so the previous version stays usable.
    """

    spark: SparkSession
    path: str
    _own: set[int] = field(default_factory=set, init=False, compare=False)

    def next_number(self) -> int:
        """Allocate the next version number, skipping past uncommitted versions. Its directory is not created."""
        version = max(self.numbers(), default=0) + 1
        self._own.add(version)
        return version

    def discard_own(self, keep: Collection[int]) -> None:
        """Delete the versions written by this instance, except those in ``keep``."""
        for version in self._own - set(keep):
            fs, hadoop_path = _resolve_hadoop_path(self.spark, self.folder(version))
            fs.delete(hadoop_path, True)
            self._own.remove(version)

    def folder(self, version: int) -> str:
        return f"{self.path}/{version:06d}"

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Write a version's manifest and success marker, making it visible to readers."""
        write_text(
            self.spark,
            f"{self.folder(version)}/manifest.json",
            json.dumps(manifest, indent=1),
        )
        write_text(self.spark, f"{self.folder(version)}/_SUCCESS", "")

    def get(self, version: int) -> Version | None:
        """Return the given version, or ``None`` if it has not been committed."""
        folder = self.folder(version)
        if not exists(self.spark, f"{folder}/_SUCCESS"):
            return None
        return Version(
            version,
            folder,
            json.loads(read_text(self.spark, f"{folder}/manifest.json")),
        )

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(None, map(self.get, sorted(self.numbers(), reverse=True)))

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def numbers(self) -> list[int]:
        """List all version numbers that have a directory, including uncommitted ones."""
        return [
            int(name) for name in list_names(self.spark, self.path) if name.isdecimal()
        ]
