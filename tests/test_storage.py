"""Tests for outputs, saved models and stored tables under reruns, job failures and invalid input."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, rand, when

from pigeonhole.operators.corpus_store import StoredFrequencies
from pigeonhole.plans import corpus, corpus_sql, features, reports
from pigeonhole.sources import storage
from pigeonhole.sources.file_tree import write_file_tree
from pigeonhole.sources.merged_table import MergeOnReadTable
from pigeonhole.sources.model_store import ModelNotFoundError, load_model, save_model
from pigeonhole.sources.prediction_csv import write_predictions
from pigeonhole.sources.tables import SchemaError, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    read_table_rows,
)


def inject_failure(df, column):
    """Return a DataFrame that raises when `column` is evaluated, simulating an interrupted job."""
    return df.withColumn(
        column, when(rand() >= 0, raise_error("stopped")).otherwise(col(column))
    )


def count_quarantine_reasons(spark, out_dir, column="reason"):
    return dict(
        spark.read.parquet(f"{out_dir}/quarantine").groupBy(column).count().collect()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert storage.get_shared_root(cluster_session) == "hdfs:///shared"


def test_schema_error_lists_missing_and_mistyped_columns(spark, odd_dir, tmp_path):
    vectors_df = read_table(spark, odd_dir, "term_vectors")
    vectors_df.drop("weights").withColumn("label", lit("x")).write.parquet(
        f"{tmp_path}/term_vectors.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="'label' is string but must be double.*'weights'.* is missing",
    ):
        features.vector_validation(spark, str(tmp_path))


def test_import_rerun_overwrites_output_and_writes_each_file_once(
    spark, odd_dir, generated_dir, tmp_path
):
    corpus.corpus_import(spark, f"{generated_dir}/sf0.001", str(tmp_path))
    assert_matches_sql(
        corpus.corpus_import(spark, odd_dir, str(tmp_path)),
        odd_dir,
        corpus_sql.IMPORTED_TEXTS,
    )
    subdirs = ["texts/split=training", "texts/split=test", "quarantine"]
    written_paths = [
        row.path
        for subdir in subdirs
        for row in spark.read.parquet(f"{tmp_path}/{subdir}").collect()
    ]
    assert sorted(written_paths) == sorted(
        row["path"] for row in read_table_rows(odd_dir, "corpus_files")
    )


def test_multilabel_articles_are_stored_in_id_order(spark, odd_dir, tmp_path):
    corpus.multilabel_import(spark, odd_dir, str(tmp_path))
    for split_dir in (tmp_path / "articles").glob("split=*"):
        ids = [
            row["doc_id"]
            for part in sorted(split_dir.glob("*.parquet"))
            for row in read_table_rows(split_dir, part.stem)
        ]
        assert ids == sorted(ids) and ids


def test_directory_import_loads_valid_files_and_quarantines_invalid_files(
    spark, tmp_path
):
    # Synthetic articles; one intentionally contains an invalid byte.
    files = {
        "training/grain/0001": b" Wheat up \r\n\r\n corn  down\t\n",
        "test/nat gas%20/0003": b"Gas fell.\n",
        "test/grain/0004": b"bad\xfc",
        "test/grain/notes": b"x",
        "README": b"x",
        "training/grain/2": b"",
        "training/_misc/5": b"Hidden from globs.",
        "training/grain/_6": b"x",
        "training/grain/.7.gz": b"x",
        "training/grain/old/8": b"x",
    }
    root = tmp_path / "my corpus"
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    texts_df = corpus.import_folders(spark, str(root), f"{tmp_path}/out")
    assert sorted(texts_df.select("doc_id", "split", "category", "text").collect()) == [
        (1, "training", "grain", "Wheat up corn  down"),
        (2, "training", "grain", ""),
        (3, "test", "nat gas%20", "Gas fell."),
        (5, "training", "_misc", "Hidden from globs."),
    ]
    assert count_quarantine_reasons(spark, f"{tmp_path}/out") == {
        "bad_encoding": 1,
        "bad_name": 3,
        "bad_path": 2,
    }
    paths_df = texts_df.select("path").union(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("path")
    )
    assert sorted(row.path for row in paths_df.collect()) == sorted(files)
    with pytest.raises(FileNotFoundError, match="no folder"):
        corpus.import_folders(spark, f"{root}/absent", f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        write_file_tree(
            create_df(spark, files.items(), "path string, content binary"), str(root)
        )


def test_rejected_result_files_and_lines_are_quarantined(spark, odd_dir, tmp_path):
    reports.result_files_import(spark, odd_dir, str(tmp_path))
    assert count_quarantine_reasons(spark, tmp_path) == {
        "bad_line": 12,
        "bad_header": 2,
        "unreadable": 1,
    }


def test_csv_export_writes_header_and_partitions_by_classifier_and_fold(
    spark, odd_dir, empty_dir, tmp_path
):
    reports.predictions_csv_export(spark, odd_dir, str(tmp_path))
    for partition in ("holdout/classifier=NB", "folds/classifier=NB/fold=2"):
        assert (
            next((tmp_path / partition).glob("*.csv"))
            .read_text()
            .startswith("run_id,doc_id,class,label,prediction\n")
        )
    assert reports.predictions_csv_export(spark, empty_dir, str(tmp_path)).count() == 0


def test_long_and_special_character_classifier_names_round_trip(spark, tmp_path):
    names = [
        "ж" * 60,
        "木" * 40,
        "木" * 55,
        "é" * 900,
        "",
        "~",
        "~~a",
        "a/b=c%2F",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    df = create_df(
        spark,
        [(name, 1.0) for name in [*names, "x" * 300, "007"]],
        "classifier string, label double",
    )
    assert sorted(
        write_predictions(df, str(tmp_path), ["classifier"]).collect()
    ) == sorted(df.collect())


def test_failed_save_preserves_previous_model(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match="No scaler is saved"):
        load_model(spark, str(tmp_path), "scaler")
    save_model(str(tmp_path), "scaler", {"run": 1}, {"rows": spark.range(1)})
    with pytest.raises(PySparkException):
        save_model(
            str(tmp_path),
            "scaler",
            {"run": 2},
            {"rows": inject_failure(spark.range(2), "id")},
        )
    assert load_model(spark, str(tmp_path), "scaler").settings == {"run": 1}
    save_model(str(tmp_path), "scaler", {"run": 3}, {"rows": spark.range(3)})
    assert load_model(spark, str(tmp_path), "scaler").tables["rows"].count() == 3


def test_applying_featurizer_requires_saved_model_and_reports_unknown_categories(
    spark, odd_dir, tmp_path
):
    with pytest.raises(ModelNotFoundError, match="No featurizer is saved"):
        features.apply_saved_featurizer(
            read_table(spark, odd_dir, "articles"), str(tmp_path)
        )
    features.featurize_with_saved_model(spark, odd_dir, str(tmp_path))
    unknown_df = spark.read.parquet(f"{tmp_path}/unknown_categories")
    assert {row.category for row in unknown_df.collect()} == {
        "Grain",
        "\U0001f4c8",
        "\uff21",
    }


def test_merges_are_commutative_idempotent_and_preserved_by_compaction(spark, tmp_path):
    def create_pairs_df(*pairs):
        return create_df(spark, pairs, "key string, n int")

    table = MergeOnReadTable(
        spark, str(tmp_path), ["key"], ["n"], fan_in=3, compact_ratio=10
    )
    table.replace(create_pairs_df(("a", 5), ("b", 1)))
    for update_df in [
        create_pairs_df(("b", 3), ("c", 2)),
        create_pairs_df(("a", 4), ("b", 2)),
        create_pairs_df(("b", 3), ("c", 2)),
        create_pairs_df(("c", 1)),
    ]:
        table.merge(update_df)
        assert dict(table.read().collect()) == {"a": 5, "b": 3, "c": 2}
    assert {file.split("/")[-3] for file in table.read().inputFiles()} == {
        "000001",
        "000005",
        "000006",
    }
    table.compact()
    assert dict(spark.read.parquet(f"{tmp_path}/000007/rows").collect()) == {
        "a": 5,
        "b": 3,
        "c": 2,
    }
    assert dict(table.read(as_of=1).collect()) == {"a": 5, "b": 1}
    assert {row.key for row in table.keys_updated_since(3).collect()} == {"b", "c"}


def test_retention_only_deletes_versions_created_by_same_writer(spark, tmp_path):
    for start_key in (0, 3):
        table = MergeOnReadTable(
            spark, str(tmp_path), ["id"], ["id"], fan_in=3, keep_versions=1
        )
        for key in range(start_key, start_key + 3):
            table.merge(spark.range(key, key + 1))
    assert sorted(row.id for row in table.read().collect()) == list(range(6))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["000004", "000008"]
    assert table.unused_versions() == [f"{tmp_path}/000004"]
    with pytest.raises(ValueError, match="no longer has"):
        table.keys_updated_since(4)


def test_corpus_merge_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path)
    changes_df = read_table(spark, odd_dir, "article_changes")
    store = corpus.init_corpus_store(spark, odd_dir, out_dir)
    StoredFrequencies.count(store, f"{out_dir}/frequencies")
    initial_rows = collect_rows(store.read())
    with pytest.raises(PySparkException):
        store.merge(inject_failure(changes_df, "text"))
    assert_same_rows(collect_rows(store.read()), initial_rows)

    for _ in range(2):
        corpus.merge_changes(store, changes_df, out_dir)
        assert_matches_sql(store.read(), odd_dir, corpus_sql.MERGED_FILINGS)
        refreshed = StoredFrequencies.refresh(store, f"{out_dir}/frequencies")
        recomputed = StoredFrequencies.count(store, f"{out_dir}/afresh")
        assert refreshed.n_documents == recomputed.n_documents
        assert_same_rows(
            collect_rows(refreshed.frequencies), collect_rows(recomputed.frequencies)
        )
    assert count_quarantine_reasons(spark, out_dir) == {
        "no_text": 2,
        "no_category": 1,
        "unknown_kind": 1,
    }
