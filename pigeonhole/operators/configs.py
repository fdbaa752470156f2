"""Classifier configurations, with default presets and a hyperparameter grid for each classifier type."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, ClassVar

from pigeonhole.operators.folds import DEFAULT_SEED, Folds

IMPURITIES = ("gini", "entropy")
# Node IDs double at each level and must fit in an int.
MAX_DEPTH = 30


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial Naive Bayes on selected and min-max scaled features."""

    name: ClassVar[str] = "NB"

    smoothing: float = 0.5
    num_features: int = 8000

    def __post_init__(self) -> None:
        _require(self.smoothing > 0, "smoothing must be above 0.")


@dataclass(frozen=True)
class DecisionTree:
    """A classification tree on selected features. If ``max_bins`` is None, every split threshold is evaluated."""

    name: ClassVar[str] = "DT"

    max_depth: int = 15
    max_bins: int | None = 32
    impurity: str = "gini"
    num_features: int = 4025

    def __post_init__(self) -> None:
        _require(
            0 <= self.max_depth <= MAX_DEPTH,
            f"max_depth must be between 0 and {MAX_DEPTH}.",
        )
        _require(
            self.max_bins is None or self.max_bins >= 2, "max_bins must be at least 2."
        )
        _require(self.impurity in IMPURITIES, f"impurity must be one of {IMPURITIES}.")


@dataclass(frozen=True)
class RandomForest(DecisionTree):
    """Trees trained on bootstrap samples, with sqrt(feature count) features sampled at each node."""

    name: ClassVar[str] = "RF"

    num_features: int = 8000
    num_trees: int = 15
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.num_trees >= 1, "num_trees must be at least 1.")
        _require(self.seed >= 0, "seed must not be negative.")


Config = NaiveBayes | DecisionTree
PRESETS: dict[str, Config] = {
    preset.name: preset for preset in (NaiveBayes(), DecisionTree(), RandomForest())
}


@dataclass(frozen=True)
class Grid:
    """Hyperparameter values that override ``base``, and the cross-validation folds to evaluate them on."""

    base: Config
    settings: Mapping[str, Sequence[Any]]
    folds: Folds = Folds()

    @property
    def configs(self) -> list[Config]:
        """All combinations, with the last parameter varying fastest. ``config_no`` is the index into this list."""
        combinations = itertools.product(*self.settings.values())
        return [
            replace(self.base, **dict(zip(self.settings, values)))
            for values in combinations
        ]


# Default search grids. The order of the parameters and their values determines each config_no.
_FEATURE_COUNTS = [50, 4025, 8000]
_DEPTHS = [5, 10, 15]
PARAM_GRIDS = {
    "NB": Grid(
        NaiveBayes(), {"smoothing": [1.0, 0.5, 1.5], "num_features": _FEATURE_COUNTS}
    ),
    "DT": Grid(
        DecisionTree(),
        {
            "max_depth": _DEPTHS,
            "max_bins": [32, 16, 64],
            "num_features": _FEATURE_COUNTS,
        },
    ),
    "RF": Grid(
        RandomForest(),
        {
            "max_depth": _DEPTHS,
            "num_trees": [5, 10, 15],
            "impurity": ["entropy", "gini"],
            "num_features": _FEATURE_COUNTS,
        },
        Folds(3),
    ),
}
