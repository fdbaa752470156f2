"""Classify text and compare classifiers on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pigeonhole.operators.cleaning import clean_texts
from pigeonhole.operators.configs import PRESETS
from pigeonhole.operators.metrics import LARGER_IS_BETTER
from pigeonhole.plans import (
    classification,
    corpus,
    experiment,
    experiment_reports,
    features,
    models,
    reports,
    searches,
    tokenization,
    vocabulary,
)
from pigeonhole.plans.experiment import Experiment, Mode
from pigeonhole.session import build_session
from pigeonhole.sources.experiment_files import has_stage
from pigeonhole.sources.lexicons import Lexicon
from pigeonhole.sources.result_files import read_result_folders
from pigeonhole.sources.storage import write_table
from pigeonhole.streaming import corpus as corpus_streams
from pigeonhole.streaming import monitoring

JOB_MODULES = (
    corpus,
    vocabulary,
    tokenization,
    features,
    experiment,
    experiment_reports,
    classification,
    models,
    reports,
    searches,
    corpus_streams,
    monitoring,
)
_MODES = [mode.value for mode in Mode]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose only required parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if _required_parameters(function) == ["spark", "data_dir"]
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    job_options = {
        "out_dir": options.out,
        "mode": options.mode and Mode(options.mode),
        "classifier": options.classifier,
        "metric_names": options.metrics,
    }
    job_kwargs = {name: value for name, value in job_options.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"The job {options.job} takes no {' or '.join(sorted(unsupported))}."
        )
    return job(spark, options.data, **job_kwargs)


def _import_corpus(
    spark: SparkSession, options: argparse.Namespace, clean: bool
) -> DataFrame:
    """Import and optionally clean the corpus. The lexicon is loaded first to fail fast on a missing file."""
    lexicon = (
        Lexicon.from_files(spark, options.stop_words, options.punctuation)
        if clean
        else None
    )
    if options.corpus:
        texts = corpus.import_folders(spark, options.corpus, options.out)
    else:
        texts = corpus.corpus_import(spark, options.data, options.out)
    return clean_texts(texts, lexicon, "path") if lexicon else texts


def _clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_table(
        _import_corpus(spark, options, clean=True),
        f"{options.out}/clean_texts",
        ["split"],
    )


def _run_experiment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    texts = _import_corpus(
        spark, options, any([options.clean, options.stop_words, options.punctuation])
    )
    documents = texts.withColumnRenamed("path", "row_id")
    featurizer_mode = Mode(options.featurizer)
    with Experiment(
        documents,
        options.out,
        featurizer_mode,
        options.strict_holdout,
        metric=options.metric,
    ) as runner:
        scores = runner.scores(
            [PRESETS[name] for name in options.classifiers],
            Mode(options.holdout),
            Mode(options.cv),
        )
    if options.report:
        return experiment_reports.build_experiment_report(
            spark, options.out, f"{options.out}/reports"
        )
    return scores


def _classify_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = spark.read.parquet(options.table)
    config = PRESETS[options.classifier]
    columns = options.id_column, options.text_column, options.class_column
    is_test = expr(options.test_where) if options.test_where else None
    return experiment.classify_table(table, *columns, options.out, config, is_test)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.stage is None or any(
        has_stage(spark, options.results, stage) for stage in ("holdout", "folds")
    ):
        return experiment_reports.build_experiment_report(
            spark, options.results, options.out
        )
    build_report = (
        reports.report_holdout_files
        if options.stage == "holdout"
        else reports.compare_fold_files
    )
    return build_report(read_result_folders(spark, options.results), options.out)


def _add_corpus_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--corpus", help="root of a SPLIT/CATEGORY/ID folder tree"
    )
    source_group.add_argument("--data", help="folder with the corpus_files table")
    parser.add_argument(
        "--stop-words",
        metavar="FILE",
        help="one stop word per line; by default Spark's English list",
    )
    parser.add_argument(
        "--punctuation",
        metavar="FILE",
        help="one mark per line; by default ASCII punctuation",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pigeonhole", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=None)

    def add_command(
        name: str, action: Callable, summary: str, out_required: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--out",
            required=out_required,
            help="folder for models, tables and predictions",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise print N rows of it",
        )
        return subparser

    run_cmd = add_command(
        "run", _run_job, "run one job on the input tables", out_required=False
    )
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_cmd.add_argument("--data", required=True, help="folder of the input tables")
    run_cmd.add_argument(
        "--mode", choices=_MODES, help="how a training job gets its model"
    )
    run_cmd.add_argument(
        "--classifier", choices=PRESETS, help="the classifier that tune_by_metric tunes"
    )
    run_cmd.add_argument(
        "--metrics",
        nargs="+",
        choices=LARGER_IS_BETTER,
        help="the metrics that it tunes by",
    )

    _add_corpus_options(
        add_command(
            "clean", _clean, "import a corpus without its punctuation and stop words"
        )
    )

    exp_cmd = add_command(
        "experiment", _run_experiment, "import, featurize, test and cross-validate"
    )
    _add_corpus_options(exp_cmd)
    exp_cmd.add_argument(
        "--classifiers", nargs="+", choices=PRESETS, default=list(PRESETS)
    )
    for stage in ("featurizer", "holdout", "cv"):
        exp_cmd.add_argument(
            f"--{stage}",
            choices=_MODES,
            default="resume",
            help=f"how the {stage} stage gets its model",
        )
    exp_cmd.add_argument(
        "--clean",
        action="store_true",
        help="clean the texts first, as naming a list file does too",
    )
    exp_cmd.add_argument(
        "--metric",
        choices=LARGER_IS_BETTER,
        default="accuracy",
        help="what the mode tune goes by",
    )
    exp_cmd.add_argument(
        "--report",
        action="store_true",
        help="go on to the full report, written to OUT/reports",
    )
    exp_cmd.add_argument(
        "--strict-holdout",
        action="store_true",
        help="fit the featurizer on the training split only",
    )

    table_cmd = add_command(
        "classify-table",
        _classify_table,
        "learn one column of a Parquet table from its text",
    )
    table_cmd.add_argument("table")
    for column in ("id", "text", "class"):
        table_cmd.add_argument(f"--{column}-column", required=True)
    table_cmd.add_argument("--classifier", choices=PRESETS, default="NB")
    table_cmd.add_argument(
        "--test-where",
        metavar="SQL",
        help="the test rows; by default those with id %% 4 = 0",
    )

    report_cmd = add_command(
        "report", _report, "score and compare classifiers from their prediction files"
    )
    report_cmd.add_argument(
        "stage",
        nargs="?",
        choices=["holdout", "cv"],
        help="for run_ID folders, the files to read",
    )
    report_cmd.add_argument(
        "--results",
        required=True,
        help="an experiment's folder, or one that holds run_ID folders",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.action is None:
        for name, job in discover_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pigeonhole").setLevel(logging.INFO)
    result = options.action(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=60)
