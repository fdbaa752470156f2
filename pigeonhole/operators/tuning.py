"""Cross-validated grid search: evaluate all configurations on all folds together, then refit the best."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, expr, get, lit

from pigeonhole.operators.classifier import Classifier, Trainer
from pigeonhole.operators.configs import Config, Grid
from pigeonhole.operators.metrics import (
    LARGER_IS_BETTER,
    compute_metrics,
    validate_metric_names,
)
from pigeonhole.operators.scoring import ProbabilityOutput
from pigeonhole.operators.training_set import ALL_ROWS
from pigeonhole.sources.storage import materialize


@dataclass(frozen=True)
class GridSearchResult:
    """The result of a completed grid search.

    ``scores`` has ``config_no``, ``fold`` and ``n_rows`` for each fold with both training and validation rows,
    plus each metric's value and the configuration's unweighted mean across folds (e.g. ``mean_accuracy``).
    The best configuration is the first one within ``tie_tolerance`` of the best mean of ``metric``.
    """

    grid: Grid
    trainer: Trainer
    scores: DataFrame
    metric: str
    tie_tolerance: float

    @classmethod
    def run(
        cls,
        df: DataFrame,
        grid: Grid,
        tie_tolerance: float = 0.0,
        metrics: Sequence[str] = ("accuracy",),
    ) -> GridSearchResult:
        """Cross-validate the grid on labelled vectors already assigned to its folds, ranking by the first metric.

        Feature selection, scaling and the learner are all fitted separately for each fold.
        """
        validate_metric_names(metrics)
        trainer = Trainer.prepare(df, grid.configs, [*grid.folds.numbers, ALL_ROWS])
        fold_models = trainer.only(grid.folds.numbers).fit(grid.configs)
        vectors = df.select("row_id", "fold", "label", "indices", "weights")
        predictions = fold_models.predict_out_of_fold(
            vectors, get_required_listing(metrics)
        )
        fold_scores = compute_metrics(predictions, ["config_no", "fold"], metrics)
        # Sum the folds in a fixed order so that equal scores produce bit-identical means.
        by_fold = Window.partitionBy("config_no").orderBy("fold")
        all_folds = by_fold.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        scores = materialize(
            fold_scores.withColumns(
                {f"mean_{name}": avg(name).over(all_folds) for name in metrics}
            )
        )
        return cls(grid, trainer, scores, metrics[0], tie_tolerance)

    def by(self, metric: str) -> GridSearchResult:
        """Return a copy of this result ranked by another of the computed metrics."""
        return replace(self, metric=metric)

    @cached_property
    def best_config_no(self) -> int | None:
        """The index of the best configuration, or None if no fold could be scored."""
        signed_score = col(f"mean_{self.metric}") * (
            1 if LARGER_IS_BETTER[self.metric] else -1
        )
        scores = dict(self.scores.select("config_no", signed_score).collect())
        return min(
            (
                i
                for i in scores
                if scores[i] >= max(scores.values()) - self.tie_tolerance
            ),
            default=None,
        )

    @property
    def best_config(self) -> Config:
        """The best configuration, or the first if no fold could be scored."""
        return self.grid.configs[self.best_config_no or 0]

    def refit(
        self, path: str | None = None, metadata: Mapping[str, Any] | None = None
    ) -> Classifier:
        """Fit the best configuration on all rows, and save it together with the grid, the metric and the scores."""
        metadata = {
            **(metadata or {}),
            **build_search_metadata(self.grid, self.metric),
            "best_config_no": self.best_config_no or 0,
        }
        return self.trainer.only([ALL_ROWS]).fit(
            [self.best_config], path, metadata, {"scores": self.scores}
        )


def get_required_listing(metrics: Sequence[str]) -> ProbabilityOutput:
    """Return the probability output needed to compute the given metrics."""
    return (
        ProbabilityOutput.OWN_LABEL if "log_loss" in metrics else ProbabilityOutput.NONE
    )


def build_search_metadata(grid: Grid, metric: str) -> dict[str, Any]:
    """Build the grid search metadata stored with a tuned model."""
    settings = {name: list(values) for name, values in grid.settings.items()}
    return {
        "grid": settings,
        "grid_base": asdict(grid.base),
        "grid_folds": asdict(grid.folds),
        "metric": metric,
    }


def build_param_columns(grid: Grid) -> list[Column]:
    """Build one column per grid parameter, holding its value for each row's ``config_no``."""
    columns, stride = [], len(grid.configs)
    for name, values in grid.settings.items():
        stride //= len(values)
        columns.append(
            get(
                lit(list(values)), expr(f"int(config_no div {stride} % {len(values)})")
            ).alias(name)
        )
    return columns


def get_search_results(model: Classifier) -> DataFrame:
    """Return a saved model's grid search results: ``config_no``, parameter values, mean metric and ``is_best``."""
    if "grid" not in model.notes:
        raise ValueError(
            "This classifier was fitted without tuning, so it has no search results."
        )
    grid = Grid(model.configs[0], model.notes["grid"])
    scores = model.tables["scores"]
    config_ids = scores.sparkSession.range(0, len(grid.configs), 1, 1).selectExpr(
        "int(id) AS config_no"
    )
    mean_col = f"mean_{model.notes['metric']}"
    mean_scores = config_ids.join(
        scores.select("config_no", mean_col).distinct(), "config_no", "left"
    )
    is_best = col("config_no") == model.notes["best_config_no"]
    return mean_scores.select(
        "config_no", *build_param_columns(grid), mean_col, is_best.alias("is_best")
    )
