"""End-to-end experiment tests: holdout accuracy, persisted stages, resuming and the CLI."""

import json
from collections import Counter
from statistics import fmean

import pytest

from pigeonhole import cli
from pigeonhole.operators.classifier import Classifier, Trainer
from pigeonhole.operators.configs import (
    PARAM_GRIDS,
    DecisionTree,
    Grid,
    NaiveBayes,
    RandomForest,
)
from pigeonhole.operators.folds import Folds
from pigeonhole.operators.metrics import METRICS
from pigeonhole.plans import (
    classification,
    corpus_sql,
    experiment,
    experiment_reports,
    models,
    reports,
)
from pigeonhole.plans.experiment import Experiment, Mode
from pigeonhole.plans.inputs import read_labelled_articles, read_labelled_vectors
from pigeonhole.plans.resumable import ResumableCrossValidation
from pigeonhole.sources.model_store import ModelNotFoundError
from pigeonhole.sources.storage import exists
from tests import brute_force, odd_tables
from tests.support import (
    assert_rows,
    assert_same_rows,
    collect_rows,
    run_duckdb_sql,
    read_table_rows,
)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def accuracy(rows):
    return fmean(row["label"] == row["prediction"] for row in rows)


def test_classifiers_beat_chance_and_rerun_reuses_saved_models(
    spark, generated_dir, tmp_path
):
    data_dir = f"{generated_dir}/sf0.01"
    scores = collect_rows(experiment.run_experiment(spark, data_dir, str(tmp_path)))
    assert len(scores) == 6 and all(row["accuracy"] > 0.3 for row in scores)
    documents = brute_force.FeaturizedCorpus(
        run_duckdb_sql(data_dir, corpus_sql.IMPORTED_TEXTS).to_pylist()
    ).documents
    holdout_rows = brute_force.holdout(documents)
    expected = {
        "classifier": "NB",
        "stage": "holdout",
        "n_rows": len(holdout_rows),
        **brute_force.scores(holdout_rows),
    }
    assert pytest.approx(expected) in scores
    assert {row["n_rows"] for row in scores if row["stage"] == "cv"} == {len(documents)}
    assert len(list(tmp_path.glob("folds/classifier=*/fold=*"))) == 30
    assert (
        json.loads((tmp_path / "reports/NB_holdout_accuracy.json").read_text())[
            "accuracy"
        ]
        == expected["accuracy"]
    )

    model_mtimes = get_file_mtimes(tmp_path / "models")
    assert_same_rows(
        collect_rows(experiment.run_experiment(spark, data_dir, str(tmp_path))),
        scores,
        tolerance=0,
    )
    report_df = experiment_reports.experiment_report(spark, data_dir, str(tmp_path))
    report = {row[:4]: row.value for row in report_df.collect()}
    assert get_file_mtimes(tmp_path / "models") == model_mtimes

    for row in scores:
        items = ["holdout"] if row["stage"] == "holdout" else map(str, range(10))
        assert fmean(
            report["score", row["classifier"], i, "f1_macro"] for i in items
        ) == pytest.approx(row["f1_macro"])
    supports = {
        key[2]: value
        for key, value in report.items()
        if key[:2] + key[3:] == ("class", "RF", "support")
    }
    assert supports == Counter(row["category"] for row in holdout_rows)
    fold_scores = [
        {
            "run_id": 0,
            "classifier": name,
            **{metric: report["score", name, str(fold), metric] for metric in METRICS},
        }
        for name in PARAM_GRIDS
        for fold in range(10)
    ]
    for pair in brute_force.tukey_hsd(fold_scores):
        p_value = report["tukey", f"{pair['a']}-{pair['b']}", pair["metric"], "p_value"]
        assert (
            p_value == pytest.approx(pair["p_value"], abs=1e-5)
            and report["anova", "all", pair["metric"], "f"] > 0
        )


def test_experiment_on_empty_corpus_returns_null_scores(spark, empty_dir):
    scores = collect_rows(experiment.run_experiment(spark, empty_dir))
    assert [(row["n_rows"], row["accuracy"]) for row in scores] == [(0, None)] * 6
    assert experiment_reports.experiment_report(spark, empty_dir).isEmpty()


def test_empty_training_split_returns_null_predictions_and_empty_comparison(
    spark, tmp_path
):
    tables = odd_tables.rows()
    tables["articles"] = [
        article for article in tables["articles"] if article[2] == "test"
    ]
    data_dir = odd_tables.write(tmp_path, tables)
    assert {
        row["prediction"]
        for row in collect_rows(classification.naive_bayes_holdout(spark, data_dir))
    } == {None}
    assert classification.cleaner_effect(spark, data_dir).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        classification.decision_tree_holdout,
        classification.random_forest_holdout,
        classification.cross_validate_decision_tree,
        classification.cross_validate_random_forest,
    ],
)
def test_tree_models_predict_each_held_out_article_once_and_meet_min_accuracy(
    spark, odd_dir, tmp_path, job
):
    actual = collect_rows(job(spark, odd_dir))
    documents = brute_force.FeaturizedCorpus(
        read_table_rows(odd_dir, "articles")
    ).documents
    expected = (
        documents if "fold" in actual[0] else brute_force.split(documents, "test")
    )
    assert sorted((row["row_id"], row["label"]) for row in actual) == [
        (row["row_id"], row["label"]) for row in expected
    ]
    if "forest" in job.__name__:
        # These articles have a few dozen terms, so nearly all of the 8000 features that the preset samples from are
        # constant. The forest can only learn them with num_features reduced to match the vocabulary size.
        runner = Experiment(read_labelled_articles(spark, odd_dir), str(tmp_path))
        config = RandomForest(num_features=40)
        actual = collect_rows(
            runner.cross_validate(config)
            if "fold" in actual[0]
            else runner.holdout(config)
        )
    assert accuracy(actual) > 0.45


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (classification.tune_decision_tree, "DT"),
        (classification.tune_random_forest, "RF"),
    ],
)
def test_tuned_model_is_saved_with_scores_and_can_be_loaded(
    spark, odd_dir, tmp_path, job, kind
):
    grid = PARAM_GRIDS[kind]
    results = collect_rows(job(spark, odd_dir, str(tmp_path)).orderBy("config_no"))
    for row, config in zip(results, grid.configs, strict=True):
        assert all(row[name] == getattr(config, name) for name in grid.settings)
    best = max(results, key=lambda row: row["mean_accuracy"])
    assert [
        row for row in results if row["is_best"] or row["holdout_accuracy"] is not None
    ] == [best]
    assert best["mean_accuracy"] > 0.5 and best["holdout_accuracy"] > 0.45

    model = Classifier.load(spark, f"{tmp_path}/models/{kind}")
    assert model.configs == [grid.configs[best["config_no"]]]
    assert model.tables["scores"].count() == len(grid.configs) * grid.folds.count
    model_mtimes = get_file_mtimes(tmp_path / "models")
    assert_same_rows(
        collect_rows(job(spark, odd_dir, str(tmp_path), Mode.LOAD)),
        results,
        tolerance=0,
    )
    assert get_file_mtimes(tmp_path / "models") == model_mtimes


def test_stage_load_tune_and_resume_modes(spark, odd_dir, tmp_path):
    articles = read_labelled_articles(spark, odd_dir)
    output_dir = str(tmp_path)
    with pytest.raises(ModelNotFoundError):
        Experiment(articles, output_dir, Mode.LOAD)
    grids = {"NB": Grid(NaiveBayes(), {"num_features": [1, 30]}, Folds(2))}
    first_run = Experiment(articles, output_dir, folds=Folds(3, seed=5), grids=grids)
    with pytest.raises(ModelNotFoundError):
        first_run.holdout(NaiveBayes(), Mode.LOAD)
    (tuned_model,) = first_run.fold_models([NaiveBayes()], Mode.TUNE)
    assert tuned_model.configs == [
        NaiveBayes(num_features=30)
    ] and tuned_model.fits == [0, 1, 2, -1]
    predictions = collect_rows(first_run.predict_out_of_fold(tuned_model))

    two_fold_run = Experiment(articles, output_dir, Mode.LOAD, folds=Folds(2))
    assert_same_rows(
        collect_rows(two_fold_run.cross_validate(NaiveBayes(), Mode.LOAD)), predictions
    )
    assert two_fold_run.fold_models(tuned_model.configs, Mode.RESUME)[0].fits == [
        0,
        1,
        -1,
    ]


def test_resume_refits_on_changed_input_and_does_not_reuse_tuned_model_as_preset(
    spark, odd_dir, tmp_path
):
    articles = read_labelled_articles(spark, odd_dir)
    grids = {"NB": Grid(NaiveBayes(), {"num_features": [1, 30]}, Folds(2))}
    Experiment(articles.where("row_id % 3 = 0"), str(tmp_path)).holdout(NaiveBayes())
    with Experiment(articles, str(tmp_path), Mode.RESUME, grids=grids) as resumed_run:
        expected = brute_force.holdout(
            brute_force.FeaturizedCorpus(read_table_rows(odd_dir, "articles")).documents
        )
        assert_rows(resumed_run.holdout(NaiveBayes(), Mode.RESUME), expected)
        assert [
            resumed_run.tune(NaiveBayes(), Mode.RESUME).saved.version for _ in range(2)
        ] == [3, 3]
        assert resumed_run.train([NaiveBayes()], Mode.RESUME)[0].configs == [
            NaiveBayes()
        ]
        scratch_files = [
            path for path in resumed_run.vectors.inputFiles() if "scratch-" in path
        ]
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
    assert not any(
        "scratch-" in path
        for path in Experiment(articles, str(tmp_path), Mode.LOAD).vectors.inputFiles()
    )


def test_strict_holdout_does_not_leak_test_data(spark, odd_dir):
    articles = read_table_rows(odd_dir, "articles")
    training = brute_force.FeaturizedCorpus(brute_force.split(articles, "training"))
    test_rows = brute_force.split(
        brute_force.FeaturizedCorpus(articles).documents, "test"
    )
    test_vectors = [{"vector": training.weigh(row["text"])} for row in test_rows]
    predictions = brute_force.NaiveBayes(training.documents).predict(test_vectors)
    is_correct = [
        training.name(pred["prediction"]) == row["category"]
        for pred, row in zip(predictions, test_rows)
    ]
    actual = (
        classification.strict_holdout_effect(spark, odd_dir)
        .where("variant = 'training_only'")
        .first()
    )
    assert (actual.n_features, actual.n_test, actual.accuracy) == (
        len(training.idf),
        len(test_rows),
        fmean(is_correct),
    )


def test_compare_presets_uses_saved_fold_scores(spark, odd_dir, tmp_path):
    actual_df = classification.compare_presets(spark, odd_dir, str(tmp_path))
    scores = [
        {**row, "run_id": 0}
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/fold_scores"))
    ]
    expected = [
        {**pair, "tukey_p": pair["p_value"]} for pair in brute_force.tukey_hsd(scores)
    ]
    assert (len(scores), len(expected)) == (30, 9)
    assert_rows(actual_df.drop("f", "anova_p"), expected, tolerance=1e-5)


def test_resumed_cross_validation_skips_completed_folds(spark, odd_dir, tmp_path):
    partial_cv = ResumableCrossValidation(
        read_labelled_vectors(spark, odd_dir), NaiveBayes(), str(tmp_path)
    )
    partial_cv.attempt(only=range(5))
    (tmp_path / "folds/fold=4/_SUCCESS").unlink()
    with pytest.raises(RuntimeError, match=r"\[4, 5, 6, 7, 8, 9\]"):
        partial_cv.predictions()
    completed_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "fold=4" not in path.parts
    }

    scores = models.cv_fold_models(spark, odd_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path).items() >= completed_mtimes.items()
    expected = brute_force.predict_out_of_fold(brute_force.read_valid_vectors(odd_dir))
    assert_rows(
        partial_cv.predictions(),
        [{**row, "attempt": 1 if row["fold"] < 4 else 2} for row in expected],
    )
    by_fold = [(fold, rows) for fold, _, rows in brute_force.iter_fold_splits(expected)]
    assert_rows(
        scores,
        [
            {"fold": fold, "n_rows": len(rows), **brute_force.scores(rows)}
            for fold, rows in by_fold
        ],
    )


def test_interrupted_fit_keeps_completed_folds_unless_config_or_input_changes(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_on_last_fold(trainer, *args):
        if trainer.training.fits == [2]:
            raise InterruptedError
        return original_fit(trainer, *args)

    vectors = read_labelled_vectors(spark, odd_dir)
    original_fit = Trainer.fit
    subset_cv = ResumableCrossValidation(
        vectors.where("row_id % 2 = 0"), NaiveBayes(), str(tmp_path), Folds(3)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Trainer, "fit", fail_on_last_fold)
        subset_cv.attempt()
    assert subset_cv.unfinished() == [2] and [
        bool(subset_cv.fold_model(fold)) for fold in range(3)
    ] == [True, True, False]

    assert ResumableCrossValidation(
        subset_cv.rows, DecisionTree(), str(tmp_path), Folds(3)
    ).unfinished() == [0, 1, 2]
    full_cv = ResumableCrossValidation(vectors, NaiveBayes(), str(tmp_path), Folds(3))
    full_cv.attempt()
    expected = brute_force.predict_out_of_fold(
        [
            row
            for row in brute_force.read_valid_vectors(odd_dir)
            if row["fold"] in range(3)
        ]
    )
    assert_rows(full_cv.predictions().drop("attempt"), expected)


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert {"corpus_import", "tukey_hsd", "stream_fold_metrics"} <= set(
        capsys.readouterr().out.split()
    )
    cli.main(["run", "corpus_rejects", "--data", odd_dir])
    assert "bad_encoding" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no mode"):
        cli.main(["run", "corpus_rejects", "--data", odd_dir, "--mode", "load"])

    columns = "--id-column row_id --text-column text --class-column category --test-where split='test'"
    cli.main(
        f"classify-table {odd_dir}/articles.parquet {columns} --out {tmp_path} --save {tmp_path}/report".split()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/report")
        .where("category = 'grain'")
        .first()
        .recall
        > 0.5
    )


def test_cli_reads_corpus_and_results_directories(spark, odd_dir, tmp_path):
    texts = {
        "crude": "The oil-barrel, by OPEC.",
        "grain": "Wheat; corn... and a harvest!",
    }
    files = {
        f"corpus/{'training' if doc_id % 3 else 'test'}/{category}/{doc_id}": texts[
            category
        ]
        for doc_id, category in enumerate([*texts] * 12)
    }
    files |= {
        f"results/{row['path']}": row["content"] or ""
        for row in read_table_rows(odd_dir, "result_files")
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content.encode())

    options = "--classifiers NB DT --clean --strict-holdout --holdout fit"
    cli.main(
        f"experiment --corpus {tmp_path}/corpus {options} --out {tmp_path}/a --save {tmp_path}/scores".split()
    )
    scores = spark.read.parquet(f"{tmp_path}/scores").collect()
    assert [row.accuracy for row in scores if row.classifier == "DT"] == [1, 1]
    cli.main(
        f"report --results {tmp_path}/a --out {tmp_path}/c --save {tmp_path}/report".split()
    )
    report = spark.read.parquet(f"{tmp_path}/report")
    assert {row.section for row in report.collect()} == {
        "class",
        "score",
        "anova",
        "tukey",
    }
    assert (
        report.where("subject = 'DT' AND item = 'grain' AND measure = 'support'")
        .first()
        .value
        == 4
    )
    for stage in ("", "cv"):
        with pytest.raises(FileNotFoundError, match="no prediction files"):
            cli.main(
                f"report {stage} --results {tmp_path}/corpus --out {tmp_path}/d".split()
            )
    cli.main(
        f"report cv --results {tmp_path}/results --out {tmp_path}/b --save {tmp_path}/pairs".split()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/pairs"),
        collect_rows(reports.compare_classifiers(spark, odd_dir)),
    )


def test_partitioning_colocates_categories_and_splits_skewed_category(spark, tmp_path):
    documents = spark.range(4000).selectExpr(
        "id AS row_id",
        "id AS doc_id",
        "'training' AS split",
        "if(id % 3 = 0, string(id % 40), 'frequent') AS category",
        "concat('word', id % 7) AS text",
    )
    with Experiment(documents, str(tmp_path)) as runner:
        rows = runner.vectors.selectExpr(
            "row_id", "category", "spark_partition_id() AS task"
        ).collect()
    assert sorted(row.row_id for row in rows) == list(range(4000))
    partition_sizes = Counter(row.task for row in rows)
    assert len({(row.category, row.task) for row in rows}) < 41 + len(partition_sizes)
    assert max(partition_sizes.values()) < sum(
        row.category == "frequent" for row in rows
    )
