"""Versioned model storage: Parquet tables plus a JSON manifest of settings.

Saving adds a version and loading reads the latest committed one. A new model therefore replaces the
previous one atomically, and a failed save leaves the previous one in use.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pigeonhole.execution import run_concurrently
from pigeonhole.sources.storage import VersionStore


class ModelNotFoundError(FileNotFoundError):
    """Raised when a folder has no saved model of the requested kind."""


@dataclass(frozen=True)
class SavedModel:
    """A saved model version. Its tables are read lazily."""

    version: int
    settings: dict[str, Any]
    tables: dict[str, DataFrame]


def save_model(
    path: str, kind: str, settings: Mapping[str, Any], tables: Mapping[str, DataFrame]
) -> SavedModel:
    """Save a model as a new version, superseding any previous one, and return it reloaded from storage."""
    spark = next(iter(tables.values())).sparkSession
    store = VersionStore(spark, path)
    version = store.next_number()
    folder = store.folder(version)
    run_concurrently(
        *(partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()),
        spark=spark,
    )
    schemas = {name: df.schema.toDDL() for name, df in tables.items()}
    store.commit(version, {"kind": kind, "settings": dict(settings), "tables": schemas})
    return load_model(spark, path, kind)


def load_model(spark: SparkSession, path: str, kind: str) -> SavedModel:
    """Load the latest saved version of a model."""
    version = VersionStore(spark, path).latest()
    if version is None or version.manifest.get("kind") != kind:
        raise ModelNotFoundError(
            f"No {kind} is saved in {path}. Fit and save one first."
        )
    tables = {
        name: spark.read.schema(schema).parquet(f"{version.path}/{name}")
        for name, schema in version.manifest["tables"].items()
    }
    return SavedModel(version.number, version.manifest["settings"], tables)
