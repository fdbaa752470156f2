"""Experiment pipeline: featurize labelled text, then train, tune, evaluate and cross-validate classifiers.

An experiment writes all of its artifacts to one directory::

    models/featurizer                  models/NB (holdout)         models/NB_folds
    holdout/classifier=NB/*.csv        folds/classifier=NB/fold=0/*.csv
    reports/NB_holdout_accuracy.json
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict
from enum import StrEnum
from functools import cached_property, partial, reduce
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    unwrap_udt,
    when,
)

from pigeonhole.execution import (
    repartition_by_key_range,
    run_concurrently,
    fingerprint,
    repartition_if_small,
)
from pigeonhole.functions.aggregates import deterministic_mean
from pigeonhole.operators import metrics
from pigeonhole.operators.classifier import Classifier, Trainer
from pigeonhole.operators.configs import PARAM_GRIDS, PRESETS, Config, Grid, NaiveBayes
from pigeonhole.operators.corpus import TEST, TRAINING, in_split, filter_labelled
from pigeonhole.operators.featurizer import Featurizer, count_terms
from pigeonhole.operators.folds import Folds
from pigeonhole.operators.training_set import ALL_ROWS
from pigeonhole.operators.tuning import GridSearchResult, build_search_metadata
from pigeonhole.plans.corpus import corpus_import
from pigeonhole.sources.experiment_files import write_stage
from pigeonhole.sources.model_store import ModelNotFoundError
from pigeonhole.sources.storage import resolve_output_folder, scratch_tables, write_text
from pigeonhole.sources.tables import require_columns, table_path

log = logging.getLogger(__name__)
Model = TypeVar("Model", Featurizer, Classifier)
# Label for categories unseen by the featurizer. These rows are excluded from training and always misclassified.
UNKNOWN_LABEL = -1.0
# Up to this many categories, per-task aggregates stay small without range partitioning by category.
_FEW_CATEGORIES = 8


class Mode(StrEnum):
    """How a stage obtains its model."""

    FIT = "fit"  # Fit a new model, overwriting any saved one.
    TUNE = "tune"  # Run a grid search and fit the best configuration, overwriting any saved model.
    LOAD = "load"  # Load the saved model, and fail if there is none.
    RESUME = "resume"  # Reuse the saved model if its input and settings match; otherwise fit a new one.


class Experiment(ExitStack):
    """Featurized documents and the training and evaluation stages that run on them.

    Documents must have ``split``, ``category``, ``text``, a unique ``row_id`` and a ``doc_id`` shared
    by all copies of an article. The featurizer is fitted on all splits, or only on the training split
    if ``strict_holdout`` is set. ``mode`` applies to the featurizer; each stage takes its own mode.
    Tuning optimizes ``metric``.

    Term counts are materialized on the first fit. When the experiment is used as a context manager,
    they are deleted on exit and only the stage outputs remain.
    """

    def __init__(
        self,
        documents: DataFrame,
        folder: str,
        mode: Mode = Mode.FIT,
        strict_holdout: bool = False,
        folds: Folds = Folds(),
        grids: Mapping[str, Grid] = PARAM_GRIDS,
        metric: str = "accuracy",
    ) -> None:
        super().__init__()
        require_columns(
            documents, "split string, category string, text string", "the documents"
        )
        metrics.validate_metric_names([metric])
        self.spark = documents.sparkSession
        self.folder = folder
        self.folds = folds
        self.grids = grids
        self.metric = metric
        self._storing = Lock()
        self._fingerprint = None
        self._documents = documents.select(
            "row_id", "doc_id", "split", "category", "text"
        )
        self._counted = count_terms(
            repartition_if_small(filter_labelled(self._documents))
        )
        self.featurizer = self._featurizer(
            f"{folder}/models/featurizer", mode, strict_holdout
        )

    @cached_property
    def vectors(self) -> DataFrame:
        """The documents with their ``label`` and TF-IDF vector."""
        return self.featurizer.transform(self._counted).fillna(UNKNOWN_LABEL, "label")

    def train(
        self, configs: Sequence[Config], mode: Mode = Mode.FIT
    ) -> list[Classifier]:
        """Return one model per configuration, fitted on the training split. Classifier types must be unique."""
        if mode == Mode.TUNE:
            return [self.tune(config) for config in configs]
        return self._models(
            configs, mode, partial(in_split, split=TRAINING), [ALL_ROWS], "", {}
        )

    def tune(self, config: Config, mode: Mode = Mode.TUNE) -> Classifier:
        """Return the best model in this classifier type's grid. Resuming only reuses a model from the same search."""
        path = self._model_path(config)
        saved_model = self._reusable(
            path, mode, build_search_metadata(self.grids[config.name], self.metric)
        )
        return saved_model or self._search(config).refit(path, self._origin())

    def test(self, model: Classifier) -> DataFrame:
        """Predict on the test split, write the predictions as CSV, report the accuracy and return the written rows."""
        name = model.configs[0].name
        test_vectors = in_split(self.vectors, TEST).select(
            "row_id", "category", "label", "indices", "weights"
        )
        predictions = write_stage(
            model.predict(test_vectors), self.folder, "holdout", name
        )
        report = metrics.accuracy(predictions).first().asDict()
        log.info("Hold-out result of %s: %s", name, report)
        write_text(
            self.spark,
            f"{self.folder}/reports/{name}_holdout_accuracy.json",
            json.dumps(report),
        )
        return predictions

    def holdout(self, config: Config, mode: Mode = Mode.FIT) -> DataFrame:
        """Train one classifier and evaluate it on the test split."""
        return self.test(*self.train([config], mode))

    def fold_models(
        self, configs: Sequence[Config], mode: Mode = Mode.FIT
    ) -> list[Classifier]:
        """For each configuration, return one model per fold plus one fitted on all rows, using all splits."""
        if mode == Mode.TUNE:
            configs = [self._search(config).best_config for config in configs]
        fits = [*self.folds.numbers, ALL_ROWS]
        notes = {"folds": asdict(self.folds)}
        return self._models(configs, mode, self.folds.assign, fits, "_folds", notes)

    def predict_out_of_fold(self, model: Classifier) -> DataFrame:
        """Compute the out-of-fold prediction for each document and write one CSV directory per fold."""
        predictions = model.predict_out_of_fold(
            Folds(**model.notes["folds"]).assign(self.vectors.drop("split"))
        )
        return write_stage(predictions, self.folder, "folds", model.configs[0].name)

    def cross_validate(self, config: Config, mode: Mode = Mode.FIT) -> DataFrame:
        """Fit or load one classifier's fold models and return its out-of-fold predictions."""
        return self.predict_out_of_fold(*self.fold_models([config], mode))

    def holdout_all(
        self, configs: Sequence[Config], mode: Mode = Mode.FIT
    ) -> DataFrame:
        """Run ``holdout`` for several classifiers concurrently, adding a ``classifier`` column."""
        return self._side_by_side(self.test, self.train(configs, mode))

    def cross_validate_all(
        self, configs: Sequence[Config], mode: Mode = Mode.FIT
    ) -> DataFrame:
        """Run ``cross_validate`` for several classifiers concurrently, adding a ``classifier`` column."""
        return self._side_by_side(
            self.predict_out_of_fold, self.fold_models(configs, mode)
        )

    def scores(
        self, configs: Sequence[Config], holdout: Mode = Mode.FIT, cv: Mode = Mode.FIT
    ) -> DataFrame:
        """Run holdout evaluation and cross-validation for each classifier.

        Returns ``(classifier, stage, n_rows, accuracy, f1_macro, f1_weighted)``. Scores for the ``cv`` stage
        are unweighted means across folds.
        """
        holdout_df, cv_df = run_concurrently(
            lambda: self.holdout_all(configs, holdout).withColumn(
                "stage", lit("holdout")
            ),
            lambda: self.cross_validate_all(configs, cv).withColumn("stage", lit("cv")),
            spark=self.spark,
        )
        predictions = holdout_df.unionByName(cv_df, allowMissingColumns=True)
        keys = ["classifier", "stage"]
        fold_scores = metrics.summarize_predictions(predictions, [*keys, "fold"])
        means = fold_scores.groupBy(keys).agg(
            *(deterministic_mean(col(name)).alias(name) for name in metrics.METRICS)
        )
        row_counts = predictions.groupBy(keys).agg(count("*").alias("n_rows"))
        expected_keys = [
            {"classifier": config.name, "stage": stage}
            for config in configs
            for stage in ("holdout", "cv")
        ]
        keys_df = self.spark.createDataFrame(pa.Table.from_pylist(expected_keys))
        return (
            keys_df.join(row_counts, keys, "left").fillna(0).join(means, keys, "left")
        )

    def _side_by_side(
        self, predict: Callable[[Classifier], DataFrame], models: Sequence[Classifier]
    ) -> DataFrame:
        def predict_and_tag(model: Classifier) -> DataFrame:
            return predict(model).withColumn("classifier", lit(model.configs[0].name))

        return reduce(
            DataFrame.union,
            run_concurrently(
                *(partial(predict_and_tag, model) for model in models), spark=self.spark
            ),
        )

    def _search(self, config: Config) -> GridSearchResult:
        grid = self.grids[config.name]
        return GridSearchResult.run(
            grid.folds.assign(in_split(self._learnable(), TRAINING)),
            grid,
            metrics=[self.metric],
        )

    def _model_path(self, config: Config, suffix: str = "") -> str:
        return f"{self.folder}/models/{config.name}{suffix}"

    def _input(self) -> str:
        """Return the fingerprint of the term counts. The first call materializes them for later passes."""
        with self._storing:
            if self._fingerprint is None:
                self._counted = self.enter_context(scratch_tables(self.spark))(
                    self._counted_by_category()
                )
                vars(self).pop("vectors", None)
                self._fingerprint = fingerprint(
                    self._counted.withColumn("term_counts", unwrap_udt("term_counts"))
                )
            return self._fingerprint

    def _counted_by_category(self) -> DataFrame:
        """Return the term counts, partitioned so that each partition holds few categories.

        Feature selection and all learners count rows by feature and label. A task that sees every label
        shuffles nearly as many counts as it reads entries, and tree models repeat this for each fold and depth.
        """
        n_rows, n_categories = self._documents.agg(
            count("category"), approx_count_distinct("category")
        ).first()
        if n_categories <= _FEW_CATEGORIES:
            return self._counted
        return count_terms(
            repartition_by_key_range(
                filter_labelled(self._documents), n_rows, "category", "row_id"
            )
        )

    def _learnable(self) -> DataFrame:
        self._input()
        return self.vectors.where(col("label") != UNKNOWN_LABEL)

    def _origin(self) -> dict[str, Any]:
        return {
            "input": self._input(),
            "featurizer_version": self.featurizer.saved.version,
        }

    def _featurizer(self, path: str, mode: Mode, strict_holdout: bool) -> Featurizer:
        saved_featurizer = self._saved(Featurizer.load, path, mode)
        if mode == Mode.LOAD:
            return saved_featurizer
        notes = {"input": self._input(), "strict_holdout": strict_holdout}
        if saved_featurizer and saved_featurizer.notes == notes:
            return saved_featurizer
        return Featurizer.fit(
            in_split(self._counted, TRAINING) if strict_holdout else self._counted,
            path,
            notes=notes,
        )

    def _reusable(
        self, path: str, mode: Mode, notes: Mapping[str, Any]
    ) -> Classifier | None:
        """Return the saved model when loading, or when resuming with matching metadata, input and featurizer."""
        model = self._saved(Classifier.load, path, mode)
        if model is None or mode == Mode.LOAD:
            return model
        return (
            model if model.notes == {**model.notes, **self._origin(), **notes} else None
        )

    def _saved(
        self, load: Callable[[SparkSession, str], Model], path: str, mode: Mode
    ) -> Model | None:
        if mode in (Mode.FIT, Mode.TUNE):
            return None
        try:
            return load(self.spark, path)
        except ModelNotFoundError:
            if mode == Mode.LOAD:
                raise
            return None

    def _models(
        self,
        configs: Sequence[Config],
        mode: Mode,
        prepare_rows: Callable[[DataFrame], DataFrame],
        fits: list[int],
        suffix: str,
        notes: Mapping[str, Any],
    ) -> list[Classifier]:
        """Load saved models where ``mode`` allows, and fit the rest concurrently with a shared feature selection."""
        if len({config.name for config in configs}) < len(configs):
            raise ValueError("An experiment keeps one model per kind of classifier.")

        def load_if_reusable(config: Config) -> Classifier | None:
            model = self._reusable(self._model_path(config, suffix), mode, notes)
            return (
                model
                if model and (mode == Mode.LOAD or model.configs == [config])
                else None
            )

        models = {config: load_if_reusable(config) for config in configs}
        if missing := [config for config in configs if models[config] is None]:
            trainer, notes = Trainer.prepare(
                prepare_rows(self._learnable()), missing, fits
            ), {**self._origin(), **notes}
            fit_tasks = (
                partial(trainer.fit, [config], self._model_path(config, suffix), notes)
                for config in missing
            )
            models.update(zip(missing, run_concurrently(*fit_tasks, spark=self.spark)))
        return list(models.values())


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classifiers: Sequence[str] = tuple(PRESETS),
    featurizer: Mode = Mode.RESUME,
    holdout: Mode = Mode.RESUME,
    cv: Mode = Mode.RESUME,
) -> DataFrame:
    """Import and featurize the corpus, then run holdout evaluation and cross-validation for each preset.

    By default, rerunning with the same ``out_dir`` reuses the saved models unless the corpus
    has changed.
    """
    folder = resolve_output_folder(spark, out_dir, "run_experiment")
    documents = corpus_import(spark, data_dir, folder).withColumnRenamed(
        "path", "row_id"
    )
    with Experiment(documents, folder, featurizer) as experiment:
        return experiment.scores([PRESETS[name] for name in classifiers], holdout, cv)


def classify_table(
    table: DataFrame,
    id_column: str,
    text_column: str,
    class_column: str,
    folder: str,
    config: Config = NaiveBayes(),
    is_test: Column | None = None,
) -> DataFrame:
    """Train a text classifier for ``class_column`` of any table and return per-class metrics on the test rows.

    Unless ``is_test`` is given, rows whose id is divisible by 4 form the test split and the rest the training split.
    """
    is_test = col(id_column) % 4 == 0 if is_test is None else is_test
    documents = table.select(
        col(id_column).alias("row_id"),
        col(id_column).alias("doc_id"),
        when(is_test, TEST).otherwise(TRAINING).alias("split"),
        col(class_column).cast("string").alias("category"),
        col(text_column).alias("text"),
    )
    with Experiment(documents, folder) as experiment:
        # Predictions are null when there is no training data; count them as misclassified.
        predictions = experiment.holdout(config).fillna(UNKNOWN_LABEL, "prediction")
    report = metrics.class_scores(metrics.label_tallies(predictions, named=True))
    return report.select(
        col("category").alias(class_column), "precision", "recall", "f1", "support"
    )


def documents_class_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate Naive Bayes language classification on the ``documents`` table.

    Returns one row per ``lang`` in the test split, with precision, recall, F1 and support.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return classify_table(
        documents,
        "doc_id",
        "text",
        "lang",
        resolve_output_folder(spark, out_dir, "documents_class_report"),
    )
