"""A fitted classifier of any type: feature selection, scaling and learner, saved together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from types import ModuleType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from pigeonhole.operators import naive_bayes
from pigeonhole.operators.configs import PRESETS, Config, NaiveBayes
from pigeonhole.operators.scoring import ProbabilityOutput, Scorer
from pigeonhole.operators.selection import select_features
from pigeonhole.operators.training_set import ALL_ROWS, TrainingSet
from pigeonhole.operators.trees import forest
from pigeonhole.sources.model_store import SavedModel, load_model, save_model
from pigeonhole.sources.storage import create_scratch_folder

_ARTIFACT_KIND = "classifier"


def _get_learner(config: Config) -> ModuleType:
    return naive_bayes if isinstance(config, NaiveBayes) else forest


@dataclass(frozen=True)
class Trainer:
    """A training set with precomputed counts and ranked features, reusable across classifiers."""

    training: TrainingSet
    selection: DataFrame
    num_features: int

    @classmethod
    def prepare(
        cls,
        vectors: DataFrame,
        configs: Sequence[Config],
        fits: Sequence[int] = (ALL_ROWS,),
    ) -> Trainer:
        """Compute training counts and, for each fit, select enough features for every configuration."""
        training_set = TrainingSet.count(vectors, fits)
        num_features = max(config.num_features for config in configs)
        return cls(
            training_set, select_features(training_set, num_features), num_features
        )

    def only(self, fits: Sequence[int]) -> Trainer:
        """Return a copy of this trainer restricted to the given fits."""
        selection = self.selection.where(col("held_out").isin(*fits))
        return replace(self, training=self.training.only(fits), selection=selection)

    def fit(
        self,
        configs: Sequence[Config],
        path: str | None = None,
        notes: Mapping[str, Any] | None = None,
        extra_tables: Mapping[str, DataFrame] | None = None,
    ) -> Classifier:
        """Train configurations of one classifier type for every fit, then save and return the reloaded classifier.

        ``notes`` (metadata) and ``extra_tables`` are saved with the model. Without a ``path``, the
        model is saved to a scratch folder that lasts for the lifetime of the application.
        """
        if len({config.name for config in configs}) != 1:
            raise ValueError(
                "The configurations of one classifier must all be of one kind."
            )
        n_required = max(config.num_features for config in configs)
        if n_required > self.num_features:
            raise ValueError(
                f"{n_required} features are needed, but only {self.num_features} were selected."
            )
        selection = self.selection.where(col("rank") <= n_required)
        model_tables = _get_learner(configs[0]).fit(self.training, selection, configs)
        settings = {
            "classifier": configs[0].name,
            "configs": [asdict(config) for config in configs],
            "fits": self.training.fits,
            "notes": dict(notes or {}),
        }
        tables = {"selection": selection, **model_tables, **(extra_tables or {})}
        return Classifier(
            save_model(
                path or create_scratch_folder(self.training.spark),
                _ARTIFACT_KIND,
                settings,
                tables,
            )
        )


@dataclass(frozen=True)
class Classifier:
    """One fitted model per configuration and fit. The ``selection`` table also holds the scaling ranges."""

    saved: SavedModel

    @classmethod
    def fit(
        cls, vectors: DataFrame, config: Config, path: str | None = None
    ) -> Classifier:
        """Fit one configuration on all the given labelled vectors, which must have a ``row_id``."""
        return Trainer.prepare(vectors, [config]).fit([config], path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved classifier, or raise ``ModelNotFoundError``."""
        return cls(load_model(spark, path, _ARTIFACT_KIND))

    @property
    def configs(self) -> list[Config]:
        preset = PRESETS[self.saved.settings["classifier"]]
        return [replace(preset, **params) for params in self.saved.settings["configs"]]

    @property
    def fits(self) -> list[int]:
        return self.saved.settings["fits"]

    @property
    def notes(self) -> dict[str, Any]:
        return self.saved.settings["notes"]

    @property
    def tables(self) -> dict[str, DataFrame]:
        return self.saved.tables

    def predict(
        self,
        vectors: DataFrame,
        probability_output: ProbabilityOutput = ProbabilityOutput.NONE,
    ) -> DataFrame:
        """Predict with the model trained on all rows.

        Returns one row per input row and configuration, replacing the vector with ``config_no``, ``prediction``
        and ``probability``. The last two are null if there was no training data. ``probability_output`` adds a
        ``probabilities`` map for the row's own ``label`` or for all labels; missing labels have probability 0.
        """
        if ALL_ROWS not in self.fits:
            raise ValueError(
                "This classifier has only fold models. Use predict_out_of_fold."
            )
        return self._predict(vectors, lit(ALL_ROWS), probability_output)

    def predict_out_of_fold(
        self,
        vectors: DataFrame,
        probability_output: ProbabilityOutput = ProbabilityOutput.NONE,
    ) -> DataFrame:
        """Like ``predict``, but with the model that held out each row's ``fold``."""
        has_model = col("fold").isin([fit for fit in self.fits if fit != ALL_ROWS])
        missing_model_error = raise_error(
            format_string("No model holds out fold %s.", "fold")
        )
        return self._predict(
            vectors,
            when(has_model, col("fold")).otherwise(missing_model_error),
            probability_output,
        )

    def _predict(
        self,
        vectors: DataFrame,
        held_out: Column,
        probability_output: ProbabilityOutput,
    ) -> DataFrame:
        return self._scorer.predict(
            vectors.withColumn("held_out", held_out), probability_output
        )

    @cached_property
    def _scorer(self) -> Scorer:
        return _get_learner(self.configs[0]).scorer(
            self.tables, self.configs, self.fits
        )
