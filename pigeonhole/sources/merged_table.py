"""A keyed merge-on-read Parquet table that supports upserts without a full rewrite."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from pigeonhole.execution import max_row_per_key
from pigeonhole.sources.storage import VersionStore, count_bytes


class MergeOnReadTable:
    """A snapshot plus subsequent updates. Reads return the row with the highest ``order`` value per key.

    Precedence depends only on row values, so merges are idempotent and order-independent.
    That makes the table a safe sink for retried jobs and streaming micro-batches.
    Keys must not be null.

    Every write creates a version whose manifest lists the versions holding the snapshot and the updates.
    Compaction is tiered: ``fan_in`` updates in one tier are combined into one in the next, or into a new snapshot
    if the updates have by then reached ``compact_ratio`` times the snapshot's size in bytes. Each row is therefore
    rewritten only a logarithmic number of times.

    If ``keep_versions`` is set, only that many of the latest versions stay readable. An instance deletes only
    folders that it wrote and that no retained version references; ``unused_versions`` lists those from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str | Column],
        fan_in: int = 8,
        compact_ratio: float = 1.0,
        keep_versions: int | None = None,
    ) -> None:
        if fan_in < 2 or (keep_versions is not None and keep_versions < 1):
            raise ValueError("fan_in must be at least 2, and keep_versions at least 1.")
        self.spark = spark
        self.key = list(key)
        self.order = list(order)
        self.fan_in = fan_in
        self.compact_ratio = compact_ratio
        self.keep_versions = keep_versions
        self._versions = VersionStore(spark, path)

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been written."""
        latest = self._versions.latest()
        return latest.number if latest else 0

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        self._write_snapshot(rows, "replace")

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``, then combine or compact the accumulated updates as needed."""
        latest = self._versions.latest()
        manifest = latest.manifest if latest else {}
        snapshot = manifest.get("snapshot")
        updates = manifest.get("updates", [])
        tiers = [*manifest.get("tiers", [0] * len(updates)), 0]
        updates = self._write_updates(rows, "merge", snapshot, updates, tiers)
        while tiers[-self.fan_in :] == tiers[-1:] * self.fan_in:
            if self._bytes(updates) >= self.compact_ratio * self._bytes(
                [snapshot] if snapshot else []
            ):
                self.compact()
                return
            combined_df = max_row_per_key(
                self._scan(updates[-self.fan_in :], rows.schema.toDDL()),
                self.key,
                self.order,
            )
            tiers = [*tiers[: -self.fan_in], tiers[-1] + 1]
            updates = self._write_updates(
                combined_df, "combine", snapshot, updates[: -self.fan_in], tiers
            )

    def compact(self) -> None:
        """Rewrite the table as a single Parquet snapshot. Worthwhile once updates are a large share of the table."""
        self._write_snapshot(self.read(), "compact")

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return one row per key at the latest or ``as_of`` version. Small updates are applied without a shuffle."""
        version = (
            self._versions.latest() if as_of is None else self._versions.get(as_of)
        )
        if version is None:
            raise FileNotFoundError(f"No table is stored in {self._versions.path}.")
        snapshot, updates, schema = (
            version.manifest[name] for name in ("snapshot", "updates", "schema")
        )
        if not updates:
            return self._scan([snapshot], schema)
        updates_df = self._scan(updates, schema)
        latest_df = max_row_per_key(updates_df, self.key, self.order)
        if snapshot is None:
            return latest_df
        snapshot_df = self._scan([snapshot], schema)
        rank = struct(*self.order)
        row = struct(*snapshot_df.columns)
        joined_df = snapshot_df.join(
            latest_df.select(*self.key, rank.alias("new_rank"), row.alias("new")),
            self.key,
            "left",
        )
        merged_df = joined_df.select(
            when(col("new_rank") > rank, col("new")).otherwise(row).alias("winner")
        )
        matched_keys = snapshot_df.select(self.key).join(
            updates_df, self.key, "left_semi"
        )
        return merged_df.select("winner.*").unionByName(
            latest_df.join(matched_keys, self.key, "left_anti")
        )

    def keys_updated_since(self, version: int) -> DataFrame:
        """Return the keys of all rows merged after the given version."""
        if version < self.version() - (self.keep_versions or inf):
            raise ValueError(
                f"The table in {self._versions.path} no longer has all writes since version {version}."
            )
        newer_commits = list(
            itertools.takewhile(
                lambda commit: commit.number > version, self._versions.newest_first()
            )
        )
        if any(commit.manifest["action"] == "replace" for commit in newer_commits):
            raise ValueError(
                f"The table in {self._versions.path} was replaced after version {version}."
            )
        merges = [
            commit.number
            for commit in newer_commits
            if commit.manifest["action"] == "merge"
        ]
        return (
            self._scan(merges, newer_commits[0].manifest["schema"])
            if merges
            else self.read().limit(0)
        ).select(self.key)

    def unused_versions(self) -> list[str]:
        """Return the folders that no retained version references, which their owner can safely delete."""
        return [
            self._versions.folder(number)
            for number in sorted(set(self._versions.numbers()) - self._needed())
        ]

    def _needed(self) -> set[int]:
        retained = itertools.islice(self._versions.newest_first(), self.keep_versions)
        return {
            number
            for version in retained
            for number in [version.manifest["snapshot"], *version.manifest["updates"]]
        }

    def _bytes(self, versions: Sequence[int]) -> int:
        return sum(
            count_bytes(self.spark, f"{self._versions.folder(version)}/rows")
            for version in versions
        )

    def _write_snapshot(self, rows: DataFrame, action: str) -> None:
        version = self._versions.next_number()
        self._write(
            version, rows, action=action, snapshot=version, updates=[], tiers=[]
        )

    def _write_updates(
        self,
        rows: DataFrame,
        action: str,
        snapshot: int | None,
        previous_updates: list[int],
        tiers: list[int],
    ) -> list[int]:
        updates = [*previous_updates, self._versions.next_number()]
        self._write(
            updates[-1],
            rows,
            action=action,
            snapshot=snapshot,
            updates=updates,
            tiers=tiers,
        )
        return updates

    def _write(self, version: int, rows: DataFrame, **manifest: object) -> None:
        rows.write.parquet(f"{self._versions.folder(version)}/rows")
        self._versions.commit(version, {**manifest, "schema": rows.schema.toDDL()})
        if self.keep_versions:
            self._versions.discard_own(keep=self._needed())

    def _scan(self, versions: Sequence[int], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self._versions.folder(version)}/rows" for version in versions)
        )
