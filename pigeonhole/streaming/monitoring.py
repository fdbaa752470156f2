"""Streaming jobs that keep vocabulary sizes and classifier scores up to date.

Running counts increase monotonically, so in the stored tables the row with the highest count is the latest.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from pigeonhole.execution import cached
from pigeonhole.functions.text import words
from pigeonhole.operators import metrics
from pigeonhole.operators.vocabulary import feature_budget
from pigeonhole.plans.reports import FOLD_KEYS
from pigeonhole.sources.merged_table import MergeOnReadTable
from pigeonhole.sources.result_files import (
    get_valid_predictions,
    parse_lines,
    get_rejected_lines,
)
from pigeonhole.sources.storage import resolve_output_folder
from pigeonhole.streaming.backfill import (
    build_append_writer,
    build_checkpointed_writer,
    run_until_caught_up,
    stream_table,
)

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(filed_at) / 86400))) AS day"
# Retain a few recent versions so that in-flight reads can finish.
RETAINED_VERSIONS = 4
RUN_BUCKETS = 32

_monitor_table = partial(MergeOnReadTable, keep_versions=RETAINED_VERSIONS)


class VocabularyMonitor:
    """Maintains tables of each term's first-seen date and of word counts per day and micro-batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.first_days = _monitor_table(
            spark, f"{folder}/vocabulary", ["term"], [-unix_date("day")]
        )
        self.daily_words = _monitor_table(
            spark, f"{folder}/daily_words", ["day", "batch_no"], ["n_words"]
        )

    def writers(self, articles: DataFrame) -> list[DataStreamWriter]:
        """Build the writers. The vocabulary is unbounded, so it is kept in a table instead of streaming state."""

        def update_vocabulary(batch_df: DataFrame, batch_no: int) -> None:
            occurrences = batch_df.select(
                expr(_UTC_DAY), explode_outer(words(col("text"))).alias("term")
            )
            with cached(occurrences.groupBy("term", "day").count(), "*") as term_counts:
                self.first_days.merge(
                    term_counts.dropna().groupBy("term").agg(F.min("day").alias("day"))
                )
                daily_counts = term_counts.groupBy("day").agg(
                    expr("sum(if(term IS NULL, 0, count)) AS n_words")
                )
                self.daily_words.merge(
                    daily_counts.withColumn("batch_no", lit(batch_no).cast("bigint"))
                )

        return [
            build_checkpointed_writer(
                articles.where("text IS NOT NULL"), self.folder, "vocabulary"
            ).foreachBatch(update_vocabulary)
        ]

    def growth(self) -> DataFrame:
        """Return ``(day, n_words, new_words, vocab_size, budget)``. The running sum sees only one row per day."""
        new_word_counts = (
            self.first_days.read().groupBy("day").agg(count("*").alias("new_words"))
        )
        daily_counts = (
            self.daily_words.read()
            .groupBy("day")
            .agg(F.sum("n_words").alias("n_words"))
        )
        daily_stats = daily_counts.join(new_word_counts, "day", "left").fillna(0)
        cumulative_stats = daily_stats.withColumn(
            "vocab_size", F.sum("new_words").over(Window.orderBy("day"))
        )
        return cumulative_stats.select("*", feature_budget(col("vocab_size")))


def stream_vocabulary_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the daily vocabulary size and feature budget as articles arrive.

    A word counts as new on the first UTC day it appears, so a late-arriving article can move it to an earlier day.
    """
    monitor = VocabularyMonitor(
        spark, resolve_output_folder(spark, out_dir, "stream_vocabulary_growth")
    )
    run_until_caught_up(
        monitor.writers(stream_table(spark, data_dir, "articles", monitor.folder))
    )
    return monitor.growth()


class FoldMonitor:
    """Maintains per-batch counts by fold and label, partitioned by run bucket, and the derived ``scores``."""

    def __init__(
        self, spark: SparkSession, folder: str, run_buckets: int = RUN_BUCKETS
    ) -> None:
        """Initialize the monitor. ``run_buckets`` must never change for a given ``folder``."""
        self.spark = spark
        self.folder = folder
        self.run_buckets = run_buckets
        self.scores = _monitor_table(
            spark, f"{folder}/fold_scores", FOLD_KEYS, ["n_rows"]
        )

    def writers(self, files: DataFrame) -> list[DataStreamWriter]:
        """Build the writers. Counts are additive across micro-batches, so the stream is stateless."""
        lines = parse_lines(files).where("fold IS NOT NULL")
        return [
            build_checkpointed_writer(
                get_valid_predictions(lines), self.folder, "fold_scores"
            ).foreachBatch(self.add_batch),
            build_append_writer(get_rejected_lines(lines), self.folder, "quarantine"),
        ]

    def add_batch(self, predictions: DataFrame, batch_no: int) -> None:
        """Write a micro-batch's label counts, overwriting any previous attempt, and rescore the affected folds."""
        partition_cols = {
            "run_bucket": pmod(xxhash64("run_id"), lit(self.run_buckets)),
            "batch_no": lit(batch_no),
        }
        with cached(
            metrics.label_tallies(predictions, FOLD_KEYS).withColumns(partition_cols),
            "*",
        ) as batch_counts:
            writer = batch_counts.hint("rebalance", "run_bucket").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").partitionBy(*partition_cols).parquet(
                f"{self.folder}/label_tallies"
            )
            stored_counts = batch_counts
            if buckets := [
                row.run_bucket
                for row in batch_counts.select("run_bucket").distinct().collect()
            ]:
                reader = self.spark.read.schema(batch_counts.schema).option(
                    "basePath", f"{self.folder}/label_tallies"
                )
                stored_counts = reader.parquet(
                    *(
                        f"{self.folder}/label_tallies/run_bucket={bucket}"
                        for bucket in buckets
                    )
                )
            affected_groups = stored_counts.join(
                batch_counts.select(*FOLD_KEYS).distinct(), FOLD_KEYS, "left_semi"
            ).groupBy(*FOLD_KEYS, "label")
            total_counts = affected_groups.agg(
                *(F.sum(name).alias(name) for name in ("support", "predicted", "hits"))
            )
            self.scores.merge(metrics.overall_scores(total_counts, FOLD_KEYS))


def stream_fold_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update fold scores incrementally as running experiments write their prediction files.

    A fold's files may span multiple micro-batches; its scores always cover all files received so far.
    """
    monitor = FoldMonitor(
        spark, resolve_output_folder(spark, out_dir, "stream_fold_metrics")
    )
    run_until_caught_up(
        monitor.writers(stream_table(spark, data_dir, "result_files", monitor.folder))
    )
    return monitor.scores.read()


class AccuracyMonitor:
    """Maintains a table of accuracy ``scores`` per classifier and UTC hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.scores = _monitor_table(
            spark, f"{folder}/hourly_scores", ["classifier", "hour_start"], ["n_rows"]
        )

    def writers(self, predictions: DataFrame) -> list[DataStreamWriter]:
        """Build the writers. The streaming state holds two counts per classifier and hour."""
        hour_start = expr(
            "timestamp_seconds(floor(unix_seconds(scored_at) / 3600) * 3600)"
        )
        hourly_accuracy = metrics.accuracy(
            predictions.withColumn("hour_start", hour_start), self.scores.key
        )
        writer = build_checkpointed_writer(
            hourly_accuracy, self.folder, "hourly_scores"
        ).outputMode("update")
        return [writer.foreachBatch(lambda batch_df, _: self.scores.merge(batch_df))]


def stream_hourly_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each classifier's hourly accuracy as predictions arrive, including late data."""
    monitor = AccuracyMonitor(
        spark, resolve_output_folder(spark, out_dir, "stream_hourly_accuracy")
    )
    run_until_caught_up(
        monitor.writers(
            stream_table(spark, data_dir, "holdout_predictions", monitor.folder)
        )
    )
    return monitor.scores.read()
