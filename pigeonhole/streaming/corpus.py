"""Streaming jobs that import, update and classify the corpus as files and changes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from pigeonhole.operators.classifier import Classifier
from pigeonhole.operators.configs import NaiveBayes
from pigeonhole.operators.corpus import get_accepted_files, get_rejected_files
from pigeonhole.operators.corpus_store import CorpusStore, find_invalid_changes
from pigeonhole.operators.featurizer import Featurizer, count_terms
from pigeonhole.plans.experiment import Experiment
from pigeonhole.plans.inputs import read_labelled_articles
from pigeonhole.sources.storage import VersionStore, resolve_output_folder, write_table
from pigeonhole.streaming.backfill import (
    build_append_writer,
    build_checkpointed_writer,
    run_until_caught_up,
    stream_table,
)

_PREDICTIONS_SCHEMA = "change_id bigint, doc_id bigint, category string, predicted_category string, batch_no bigint"


def build_import_writers(files: DataFrame, folder: str) -> list[DataStreamWriter]:
    """Build writers that append accepted files to ``texts`` and rejected ones, with a reason, to ``quarantine``."""
    return [
        build_append_writer(
            get_accepted_files(files, "modified_at"), folder, "texts"
        ).partitionBy("split"),
        build_append_writer(
            get_rejected_files(files, "modified_at"), folder, "quarantine"
        ),
    ]


def stream_corpus_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import each incoming corpus file exactly once and return the labelled text table.

    Applies the same rules as the batch import and adds the file's ``modified_at`` to each row.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_corpus_import")
    files = stream_table(spark, data_dir, "corpus_files", folder)
    run_until_caught_up(build_import_writers(files, folder))
    schema = get_accepted_files(files, "modified_at").schema
    return spark.read.schema(schema).parquet(f"{folder}/texts").select(*schema.names)


def build_upsert_writers(
    changes: DataFrame, store: CorpusStore, folder: str
) -> list[DataStreamWriter]:
    """Build writers that merge each micro-batch into the corpus and append invalid changes to ``quarantine``."""
    return [
        build_checkpointed_writer(changes, folder, "corpus").foreachBatch(
            lambda batch_df, _: store.merge(batch_df)
        ),
        build_append_writer(find_invalid_changes(changes), folder, "quarantine"),
    ]


def stream_corpus_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the stored corpus and return it, handling late, out-of-order and duplicate changes.

    The first run loads the initial articles; later runs only merge changes. The result matches the batch upsert.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_corpus_upsert")
    store = CorpusStore(spark, f"{folder}/corpus")
    if not store.table.version():
        store.start(read_labelled_articles(spark, data_dir))
    run_until_caught_up(
        build_upsert_writers(
            stream_table(spark, data_dir, "article_changes", folder), store, folder
        )
    )
    return store.read()


def read_stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions table populated by the writers from ``build_classification_writers``."""
    return spark.read.schema(_PREDICTIONS_SCHEMA).parquet(f"{folder}/predictions")


def build_classification_writers(
    changes: DataFrame, featurizer: Featurizer, model: Classifier, folder: str
) -> list[DataStreamWriter]:
    """Build writers that append one predicted category per ``put`` to ``predictions``, ignoring redeliveries.

    Duplicates can arrive at any time, so they are removed by checking the output table instead of keeping
    streaming state. Each micro-batch writes its own partition, which is overwritten on retry.
    """

    def classify_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_puts = batch_df.dropDuplicates(["change_id"])
        if batch_no > 0:
            # Change IDs increase over time, so this lower bound lets the scan skip most older files.
            is_recent = col("change_id") >= batch_df.agg(F.min("change_id")).first()[0]
            existing_predictions = read_stored_predictions(
                batch_df.sparkSession, folder
            ).where(is_recent & (col("batch_no") < batch_no))
            new_puts = new_puts.join(existing_predictions, "change_id", "left_anti")
        texts = new_puts.selectExpr("change_id AS row_id", "doc_id", "category", "text")
        classified_df = featurizer.name_predictions(
            model.predict(featurizer.weigh(count_terms(texts)))
        )
        predictions = classified_df.selectExpr(
            "row_id AS change_id", "doc_id", "category", "predicted_category"
        )
        write_table(predictions, f"{folder}/predictions/batch_no={batch_no}")

    puts = changes.where("change_kind = 'put' AND text IS NOT NULL")
    return [
        build_checkpointed_writer(puts, folder, "predictions").foreachBatch(
            classify_batch
        )
    ]


def stream_classify_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify new and updated articles as they arrive, using models fitted once and loaded on each start.

    Each ``put`` gets one ``predicted_category``, even if a later change supersedes it.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_classify_articles")
    model_path = f"{folder}/models/{NaiveBayes.name}"
    if not VersionStore(spark, model_path).latest():
        with Experiment(read_labelled_articles(spark, data_dir), folder) as experiment:
            experiment.train([NaiveBayes()])
    featurizer = Featurizer.load(spark, f"{folder}/models/featurizer")
    model = Classifier.load(spark, model_path)
    changes = stream_table(spark, data_dir, "article_changes", folder)
    run_until_caught_up(
        build_classification_writers(changes, featurizer, model, folder)
    )
    return read_stored_predictions(spark, folder).drop("batch_no")
