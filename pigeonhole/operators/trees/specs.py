"""Specifications of the trees that a set of configurations needs, with seeded row and feature sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pigeonhole.operators.configs import DecisionTree, RandomForest

MIN_GAIN = 1e-9
GAIN_TOLERANCE = 1e-12
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


@dataclass(frozen=True)
class SplitRule:
    """The hyperparameters that determine a node's split. A rule with a ``seed`` randomly samples rows and features."""

    num_features: int
    max_bins: int | None
    impurity: str
    seed: int | None

    @classmethod
    def of(cls, config: DecisionTree) -> SplitRule:
        seed = config.seed if isinstance(config, RandomForest) else None
        return cls(config.num_features, config.max_bins, config.impurity, seed)

    @property
    def features_per_node(self) -> int:
        return (
            self.num_features
            if self.seed is None
            else math.ceil(math.sqrt(self.num_features))
        )


@dataclass(frozen=True)
class TreeSpec:
    """One tree to train, using the largest ``max_depth`` of the configurations that share it."""

    held_out: int
    rule: SplitRule
    tree_no: int
    max_depth: int

    @property
    def sample(self) -> tuple:
        """Key shared by trees with the same rows and random draws, so their identical nodes can be counted once."""
        if self.rule.seed is None:
            return (self.held_out,)
        return self.held_out, self.rule.seed, self.tree_no, self.rule.num_features

    @property
    def draw(self) -> tuple:
        """Key shared by trees with the same per-row sample counts, apart from held-out rows."""
        return self.rule.seed, self.tree_no

    @property
    def salt(self) -> int:
        """Hash salt that distinguishes this tree's random draws from those of other trees and seeds."""
        return (
            (((self.rule.seed or 0) << 20) + self.tree_no + 1)
            * 0x9E3779B97F4A7C15
            % (1 << 63)
        )

    def times_drawn(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's sample count: 1 if unseeded, otherwise a Poisson bootstrap count keyed on the row hash."""
        if self.rule.seed is None:
            return np.ones(len(row_hashes), np.int64)
        return np.searchsorted(_POISSON_CDF, _hash_to_uniform(row_hashes ^ self.salt))


def draw_feature_permutations(nodes: pd.DataFrame) -> dict[str, np.ndarray]:
    """Derive each node's ``stride`` and ``start`` from its ``node_id`` and its tree's ``salt`` and ``n_features``.

    ``(place * stride + start) % n_features`` permutes the selected features. The node's split candidates
    are the first ``features_per_node`` features in that order.
    """
    n_features = nodes["n_features"].to_numpy()
    keys = 2 * nodes["node_id"].to_numpy() ^ nodes["salt"].to_numpy()
    stride, start = (
        (_hash_to_uniform(keys ^ draw) * n_features).astype(np.int64) for draw in (0, 1)
    )
    while (has_common_factor := np.gcd(stride, n_features) > 1).any():
        stride += has_common_factor
    return {"stride": stride, "start": start}


def _hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """Hash each key to a float in [0, 1) using the SplitMix64 mixing function."""
    mixed = keys.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) / float(1 << 53)


def tree_count(config: DecisionTree) -> int:
    return config.num_trees if isinstance(config, RandomForest) else 1


def build_tree_specs(
    configs: Sequence[DecisionTree], fits: Sequence[int]
) -> list[TreeSpec]:
    """Build the tree specs that cover all configurations. A tree's id is its index in the returned list.

    A shallower tree is a truncation of a deeper one and a smaller forest is a prefix of a larger
    one, so only the largest is trained for each rule. Within a fit, rules with more features come first.
    """
    configs_by_rule: dict[SplitRule, list[DecisionTree]] = {}
    for config in sorted(configs, key=lambda config: -config.num_features):
        configs_by_rule.setdefault(SplitRule.of(config), []).append(config)
    return [
        TreeSpec(fit, rule, tree_no, max(config.max_depth for config in rule_configs))
        for fit in fits
        for rule, rule_configs in configs_by_rule.items()
        for tree_no in range(max(map(tree_count, rule_configs)))
    ]
