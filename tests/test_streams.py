"""Tests that streaming output is unaffected by arrival order, restarts and replayed micro-batches."""

import pytest
from pyspark.sql import DataFrameReader

from pigeonhole.plans import corpus_sql
from pigeonhole.streaming import corpus, monitoring, monitoring_sql
from pigeonhole.streaming import corpus_sql as corpus_streams_sql
from tests import odd_tables
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows

STREAMS = {
    corpus.stream_corpus_import: ("corpus_files", corpus_streams_sql.DATED_TEXTS),
    corpus.stream_corpus_upsert: ("article_changes", corpus_sql.MERGED_FILINGS),
    monitoring.stream_vocabulary_growth: ("articles", monitoring_sql.VOCABULARY_GROWTH),
    monitoring.stream_fold_metrics: ("result_files", monitoring_sql.FOLD_FILE_SCORES),
    monitoring.stream_hourly_accuracy: (
        "holdout_predictions",
        monitoring_sql.HOURLY_ACCURACY,
    ),
}


def run_with_crash_recovery(spark, job, table, base_dir, n_initial_files=3):
    """Run `job` on the newest rows, delete its last checkpoint commit, then restart it with the remaining rows."""
    tables = odd_tables.rows()
    input_rows = sorted(tables.pop(table), key=lambda row: row[-1], reverse=True)
    data_dir = odd_tables.write(base_dir / "data", tables)
    out_dir = base_dir / "out"

    def write_input_files(parts):
        for part in parts:
            rows = input_rows[
                part * len(input_rows) // 5 : (part + 1) * len(input_rows) // 5
            ]
            odd_tables.write_parquet_file(
                base_dir / "data" / f"{table}.parquet" / f"{part}.parquet", table, rows
            )

    write_input_files(range(n_initial_files))
    job(spark, data_dir, str(out_dir))
    last_commits = [
        *out_dir.glob("checkpoints/*/commits/2*"),
        *out_dir.glob("checkpoints/*/commits/.2*"),
    ]
    assert last_commits
    for commit in last_commits:
        commit.unlink()
    write_input_files(range(n_initial_files, 5))
    return job(spark, data_dir, str(out_dir))


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_restart_does_not_drop_or_duplicate_records(spark, odd_dir, tmp_path, job):
    table, sql = STREAMS[job]
    assert_matches_sql(
        run_with_crash_recovery(spark, job, table, tmp_path), odd_dir, sql
    )


def test_classification_restart_reuses_model_and_scores_each_change_once(
    spark, odd_dir, tmp_path
):
    recovered_df = run_with_crash_recovery(
        spark, corpus.stream_classify_articles, "article_changes", tmp_path
    )
    assert_same_rows(
        collect_rows(recovered_df),
        collect_rows(corpus.stream_classify_articles(spark, odd_dir)),
    )
    assert [path.name for path in (tmp_path / "out/models/NB").iterdir()] == ["000001"]


def test_single_file_is_split_into_micro_batches_and_processed_once(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        hourly_df = monitoring.stream_hourly_accuracy(spark, odd_dir, str(tmp_path))
        assert_matches_sql(hourly_df, odd_dir, monitoring_sql.HOURLY_ACCURACY)
        assert len(list(tmp_path.glob("checkpoints/*/commits/[0-9]"))) == 3


def test_stream_reads_files_appended_to_single_file_table(spark, odd_dir, tmp_path):
    hourly_df = run_with_crash_recovery(
        spark, monitoring.stream_hourly_accuracy, "holdout_predictions", tmp_path, 1
    )
    assert_matches_sql(hourly_df, odd_dir, monitoring_sql.HOURLY_ACCURACY)


def test_fold_monitor_reads_one_bucket_per_batch_and_limits_retained_versions(
    spark, monkeypatch, tmp_path
):
    monitor = monitoring.FoldMonitor(spark, str(tmp_path))
    read_paths = []
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.extend(paths)
        or original_read(reader, *paths),
    )
    schema = (
        "run_id bigint, classifier string, fold int, label double, prediction double"
    )
    for batch_id in range(40):
        read_paths.clear()
        monitor.add_batch(
            create_df(
                spark, [(batch_id % 10, "NB", 0, 0.0, float(batch_id >= 30))], schema
            ),
            batch_id,
        )
        assert [
            "run_bucket=" in path for path in read_paths if "label_tallies" in path
        ] == [True]
        assert (
            len(list((tmp_path / "fold_scores").iterdir()))
            <= monitor.scores.fan_in + monitoring.RETAINED_VERSIONS
        )
    scores_df = monitor.scores.read().select("run_id", "n_rows", "accuracy")
    assert sorted(scores_df.collect()) == [(run_id, 4, 0.75) for run_id in range(10)]
