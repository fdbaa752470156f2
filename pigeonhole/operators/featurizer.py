"""Convert labelled text to a numeric label and a hashed TF-IDF vector, entirely in the JVM.

Hashing needs no fitting, so it runs first and reads each text once. Fitting and weighting then
work on the much smaller term counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    asc,
    col,
    count,
    desc,
    explode,
    inline,
    log,
    unwrap_udt,
    when,
)

from pigeonhole.execution import skew_aware_join, add_row_numbers
from pigeonhole.functions.sparse import NUM_FEATURES
from pigeonhole.functions.text import tokens
from pigeonhole.sources.model_store import SavedModel, load_model, save_model
from pigeonhole.sources.storage import materialize

# A term must appear in at least this many documents to get a non-zero weight.
MIN_DOC_FREQ = 2
_ARTIFACT_KIND = "featurizer"


def tokenize(texts: DataFrame) -> DataFrame:
    """Tokenize the non-null ``text`` into ``all_tokens``, and add ``tokens`` with English stop words removed."""
    remover = StopWordsRemover(
        inputCol="all_tokens", outputCol="tokens", caseSensitive=True, locale="en_US"
    )
    return remover.transform(texts.withColumn("all_tokens", tokens(col("text"))))


def count_terms(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` with ``term_counts``, an ML vector of token counts per hash bucket."""
    return (
        _build_hashing_tf()
        .transform(tokenize(texts))
        .drop("text", "all_tokens", "tokens")
    )


def with_feature(token_rows: DataFrame) -> DataFrame:
    """Add ``feature``, the hash bucket of the ``token`` column. Spark SQL's ``hash`` does not match ``HashingTF``."""
    hashed = _build_hashing_tf().transform(
        token_rows.withColumn("tokens", array("token"))
    )
    return hashed.select(
        *token_rows.columns, unwrap_udt("term_counts")["indices"][0].alias("feature")
    )


def bucket_counts(term_counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``(*extra_cols, feature, n)`` row per document and non-empty hash bucket."""
    vector = col("vector")
    unwrapped = term_counts.select(
        *extra_cols, unwrap_udt("term_counts").alias("vector")
    )
    pairs = inline(arrays_zip(vector["indices"], vector["values"])).alias(
        "feature", "n"
    )
    return unwrapped.select(*extra_cols, pairs).withColumn("n", col("n").cast("bigint"))


def document_frequencies(term_counts: DataFrame) -> DataFrame:
    """Return ``(feature, doc_freq)`` per non-empty hash bucket. The row count is bounded by the number of buckets."""
    features = term_counts.select(
        explode(unwrap_udt("term_counts")["indices"]).alias("feature")
    )
    return features.groupBy("feature").agg(count("*").alias("doc_freq"))


def idf(
    doc_freq: Column, n_documents: Column | int, min_doc_freq: int = MIN_DOC_FREQ
) -> Column:
    """Return the inverse document frequency, or 0 if ``doc_freq`` is below ``min_doc_freq``."""
    return when(
        doc_freq >= min_doc_freq, log((n_documents + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def idf_table(term_counts: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Compute ``(feature, doc_freq, idf)`` in a single pass, using sentinel feature -1 to count the documents."""
    features = term_counts.select(
        explode(array_append(unwrap_udt("term_counts")["indices"], -1)).alias("feature")
    )
    frequencies = materialize(
        features.groupBy("feature").agg(count("*").alias("doc_freq"))
    )
    n_documents = frequencies.where("feature = -1").select("doc_freq").scalar()
    return frequencies.where("feature >= 0").withColumn(
        "idf", idf(col("doc_freq"), n_documents, min_doc_freq)
    )


def category_sizes(documents: DataFrame) -> DataFrame:
    """Return ``(category, n_rows)`` for each non-null category."""
    return (
        documents.where("category IS NOT NULL")
        .groupBy("category")
        .agg(count("*").alias("n_rows"))
    )


def index_categories(sizes: DataFrame) -> DataFrame:
    """Return ``(category, label, n_rows)``, with zero-based labels by descending size, then in code point order."""
    indexed = add_row_numbers(sizes, [desc("n_rows"), asc("category")], "label")
    return indexed.select("category", col("label").cast("double"), "n_rows")


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="term_counts", numFeatures=NUM_FEATURES
    )


@dataclass(frozen=True)
class Featurizer:
    """A fitted featurizer: the label index of each category and the IDF weight of each hash bucket."""

    saved: SavedModel

    @classmethod
    def fit(
        cls,
        term_counts: DataFrame,
        path: str,
        min_doc_freq: int = MIN_DOC_FREQ,
        notes: Mapping[str, Any] | None = None,
    ) -> Featurizer:
        """Fit on materialized ``count_terms`` rows with a ``category``; save with ``notes``, replacing any earlier fit."""
        n_documents = term_counts.agg(count("*")).scalar()
        weights = document_frequencies(term_counts).withColumn(
            "idf", idf(col("doc_freq"), n_documents, min_doc_freq)
        )
        tables = {
            "labels": index_categories(category_sizes(term_counts)),
            "weights": weights,
        }
        return cls(
            save_model(
                path,
                _ARTIFACT_KIND,
                {"min_doc_freq": min_doc_freq, "notes": dict(notes or {})},
                tables,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Featurizer:
        """Load a saved featurizer, or raise ``ModelNotFoundError``."""
        return cls(load_model(spark, path, _ARTIFACT_KIND))

    @property
    def notes(self) -> dict[str, Any]:
        return self.saved.settings.get("notes", {})

    @property
    def labels(self) -> DataFrame:
        """The ``(category, label)`` lookup table of known categories."""
        return self.saved.tables["labels"].select("category", "label")

    @property
    def n_weighted_features(self) -> int:
        """The number of hash buckets with a non-zero IDF weight."""
        return int(np.count_nonzero(self._idf_vector.values))

    def transform(self, term_counts: DataFrame) -> DataFrame:
        """Apply IDF weights to ``count_terms`` rows and add the ``label``, null for unknown categories."""
        return skew_aware_join(
            self.weigh(term_counts), self.labels, ["category"], "left"
        )

    def weigh(self, term_counts: DataFrame) -> DataFrame:
        """Replace the ``term_counts`` column with the ``indices`` and ``weights`` of the TF-IDF vector."""
        other_cols = [name for name in term_counts.columns if name != "term_counts"]
        idf_scaler = ElementwiseProduct(
            scalingVec=self._idf_vector, inputCol="term_counts", outputCol="vector"
        )
        unwrapped = idf_scaler.transform(term_counts).withColumn(
            "vector", unwrap_udt("vector")
        )
        return unwrapped.select(
            *other_cols, "vector.indices", col("vector.values").alias("weights")
        )

    def name_predictions(self, predictions: DataFrame) -> DataFrame:
        """Add ``predicted_category``, the category name for each ``prediction``."""
        return skew_aware_join(
            predictions,
            self.labels.toDF("predicted_category", "prediction"),
            ["prediction"],
            "left",
        )

    def unknown_categories(self, documents: DataFrame) -> DataFrame:
        """Return ``(category, n_rows)`` for categories not seen during fitting."""
        return category_sizes(documents).join(self.labels, "category", "left_anti")

    @cached_property
    def _idf_vector(self) -> DenseVector:
        """One IDF weight per hash bucket: 2 MB regardless of corpus size."""
        weights = self.saved.tables["weights"].select("feature", "idf").toArrow()
        vector = np.zeros(NUM_FEATURES)
        vector[weights["feature"].to_numpy()] = weights["idf"].to_numpy()
        return DenseVector(vector)
