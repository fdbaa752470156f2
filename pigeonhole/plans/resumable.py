"""Cross-validation that can be interrupted at any point and resumed from its saved state."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pigeonhole.execution import run_concurrently, fingerprint
from pigeonhole.operators.classifier import Classifier, Trainer
from pigeonhole.operators.configs import Config
from pigeonhole.operators.folds import Folds
from pigeonhole.sources.model_store import ModelNotFoundError
from pigeonhole.sources.prediction_csv import read_predictions, write_predictions
from pigeonhole.sources.storage import VersionStore, exists, read_text, write_text

log = logging.getLogger(__name__)


class ResumableCrossValidation:
    """Compute out-of-fold predictions for labelled vectors with a ``fold`` column and save them in one folder.

    Folds that still need fitting share one counting pass, but each saves its model and predictions as soon
    as they are ready, so an interruption loses no completed fold. Both outputs record the settings and an
    input fingerprint and are reused only while those match. Changing either recomputes every fold.
    """

    def __init__(
        self, vectors: DataFrame, config: Config, folder: str, folds: Folds = Folds()
    ) -> None:
        self.spark = vectors.sparkSession
        self.rows = folds.members(vectors).select(
            "row_id", "fold", "label", "indices", "weights"
        )
        self.config = config
        self.folder = folder
        self.folds = folds

    def fold_folder(self, fold: int) -> str:
        return f"{self.folder}/folds/fold={fold}"

    def fold_model(self, fold: int) -> Classifier | None:
        """Load the model that holds out this fold, or return None if none matches the current input and settings."""
        try:
            model = Classifier.load(self.spark, self._model_path(fold))
        except ModelNotFoundError:
            return None
        return model if model.notes == self._origin else None

    def unfinished(self) -> list[int]:
        """Return the folds whose output is missing, incomplete, or computed from different input or settings."""

        def is_finished(folder: str) -> bool:
            is_complete = exists(self.spark, f"{folder}/_SUCCESS") and exists(
                self.spark, f"{folder}/_origin.json"
            )
            return (
                is_complete
                and json.loads(read_text(self.spark, f"{folder}/_origin.json"))
                == self._origin
            )

        return [
            fold
            for fold in self.folds.numbers
            if not is_finished(self.fold_folder(fold))
        ]

    def attempt(self, only: Iterable[int] | None = None) -> None:
        """Run the unfinished folds, restricted to ``only`` if given. Completed folds are skipped."""
        requested_folds = set(self.folds.numbers if only is None else only)
        models = {
            fold: self.fold_model(fold)
            for fold in self.unfinished()
            if fold in requested_folds
        }
        if not models:
            return
        attempts = VersionStore(self.spark, f"{self.folder}/attempts")
        provenance = self._origin
        attempt_no = attempts.next_number()
        attempts.commit(attempt_no, {"folds": list(models), **provenance})
        folds_to_fit = [fold for fold, model in models.items() if model is None]
        log.info(
            "Attempt %d takes on folds %s, and has to fit %s",
            attempt_no,
            list(models),
            folds_to_fit,
        )
        trainer = (
            Trainer.prepare(self.rows, [self.config], folds_to_fit)
            if folds_to_fit
            else None
        )

        def run_fold(fold: int) -> None:
            model = models[fold] or trainer.only([fold]).fit(
                [self.config], self._model_path(fold), provenance
            )
            predictions = model.predict_out_of_fold(
                self.rows.where(col("fold") == fold)
            )
            output_df = predictions.select(
                "row_id", "label", "prediction", lit(attempt_no).alias("attempt")
            )
            write_predictions(output_df, self.fold_folder(fold))
            write_text(
                self.spark,
                f"{self.fold_folder(fold)}/_origin.json",
                json.dumps(provenance),
            )

        run_concurrently(
            *(partial(run_fold, fold) for fold in models), spark=self.spark
        )

    def predictions(self) -> DataFrame:
        """Read the saved ``(row_id, fold, label, prediction, attempt)`` rows. All folds must be complete."""
        if unfinished := self.unfinished():
            raise RuntimeError(
                f"Folds {unfinished} in {self.folder} are unfinished. Run another attempt."
            )
        other_fields = StructType.fromDDL(
            "fold int, label double, prediction double, attempt int"
        )
        schema = StructType([self.rows.schema["row_id"], *other_fields])
        return self.folds.members(
            read_predictions(self.spark, f"{self.folder}/folds", schema, ["fold"])
        )

    @cached_property
    def _origin(self) -> dict[str, Any]:
        settings = {
            "classifier": self.config.name,
            "config": asdict(self.config),
            "n_folds": self.folds.count,
        }
        return {**settings, "input": fingerprint(self.rows)}

    def _model_path(self, fold: int) -> str:
        return f"{self.folder}/models/{self.config.name}_fold_{fold}"
