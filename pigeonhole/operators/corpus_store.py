"""A versioned corpus store with upserts and deletes, and incrementally maintained document frequencies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pigeonhole.execution import max_row_per_key, repartition_if_small
from pigeonhole.operators.featurizer import count_terms, document_frequencies
from pigeonhole.sources.merged_table import MergeOnReadTable
from pigeonhole.sources.model_store import SavedModel, load_model, save_model
from pigeonhole.sources.storage import materialize

RECORD_KEY = ("doc_id", "split", "category")
# Changes take precedence over rows from the initial load; within each group, the latest row wins.
_PRECEDENCE = ("is_change", "updated_at", "serial")
_INVALID_REASON_SQL = """
    CASE
        WHEN category IS NULL THEN 'no_category'
        WHEN change_kind NOT IN ('put', 'delete') THEN 'unknown_kind'
        WHEN change_kind = 'put' AND text IS NULL THEN 'no_text'
    END"""
_FREQUENCIES_ARTIFACT_KIND = "table of document frequencies"


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, with a rejection ``reason``."""
    return changes.withColumn("reason", expr(_INVALID_REASON_SQL)).where(
        "reason IS NOT NULL"
    )


class CorpusStore:
    """A table of article texts keyed by ``(doc_id, split, category)``.

    Deletes are stored as tombstones (null text), so an older put that arrives late can't restore the record.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeOnReadTable(spark, path, RECORD_KEY, _PRECEDENCE)

    def start(self, documents: DataFrame) -> None:
        """Overwrite the corpus with labelled articles, keeping the last loaded row for each key."""
        records = documents.selectExpr(
            *RECORD_KEY,
            "text",
            "filed_at AS updated_at",
            "false AS is_change",
            "row_id AS serial",
        )
        self.table.replace(max_row_per_key(records, RECORD_KEY, ["serial"]))

    def merge(self, changes: DataFrame) -> None:
        """Apply valid upserts and deletes. The cost scales with the number of changes, not the corpus size."""
        records = changes.where(f"{_INVALID_REASON_SQL} IS NULL").selectExpr(
            *RECORD_KEY,
            "if(change_kind = 'put', text, NULL) AS text",
            "changed_at AS updated_at",
            "true AS is_change",
            "change_id AS serial",
        )
        self.table.merge(max_row_per_key(records, RECORD_KEY, _PRECEDENCE))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read ``(doc_id, split, category, text, updated_at)`` at version ``as_of``, defaulting to the latest."""
        return (
            self.table.read(as_of)
            .where("text IS NOT NULL")
            .select(*RECORD_KEY, "text", "updated_at")
        )


@dataclass(frozen=True)
class StoredFrequencies:
    """The document count and each feature's ``doc_freq``, as of one version of a stored corpus."""

    saved: SavedModel

    @classmethod
    def count(cls, corpus: CorpusStore, path: str) -> StoredFrequencies:
        """Compute document frequencies over the full corpus and save the result."""
        version = corpus.table.version()
        texts = corpus.read(version).select("text")
        return cls._save(
            path,
            version,
            texts.count(),
            document_frequencies(count_terms(repartition_if_small(texts))),
        )

    @classmethod
    def refresh(cls, corpus: CorpusStore, path: str) -> StoredFrequencies:
        """Update incrementally, tokenizing only the old and new texts of records merged since the saved version."""
        stored = cls(load_model(corpus.table.spark, path, _FREQUENCIES_ARTIFACT_KIND))
        saved_version = stored.saved.settings["corpus_version"]
        current_version = corpus.table.version()
        if saved_version == current_version:
            return stored
        updated_keys = corpus.table.keys_updated_since(saved_version)
        old_texts, new_texts = (
            materialize(
                corpus.read(version)
                .join(updated_keys, list(RECORD_KEY), "left_semi")
                .select("text")
            )
            for version in (saved_version, current_version)
        )
        decrements = document_frequencies(count_terms(old_texts)).withColumn(
            "doc_freq", -col("doc_freq")
        )
        combined = stored.frequencies.union(decrements).union(
            document_frequencies(count_terms(new_texts))
        )
        frequencies = (
            combined.groupBy("feature")
            .agg(F.sum("doc_freq").alias("doc_freq"))
            .where("doc_freq > 0")
        )
        return cls._save(
            path,
            current_version,
            stored.n_documents - old_texts.count() + new_texts.count(),
            frequencies,
        )

    @property
    def n_documents(self) -> int:
        return self.saved.settings["n_documents"]

    @property
    def frequencies(self) -> DataFrame:
        return self.saved.tables["frequencies"]

    @classmethod
    def _save(
        cls, path: str, corpus_version: int, n_documents: int, frequencies: DataFrame
    ) -> StoredFrequencies:
        settings = {"corpus_version": corpus_version, "n_documents": n_documents}
        return cls(
            save_model(
                path, _FREQUENCIES_ARTIFACT_KIND, settings, {"frequencies": frequencies}
            )
        )
