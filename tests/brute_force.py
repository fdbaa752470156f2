"""Slow, dense reference implementations of the algorithms, independent of the library's implementations.

A labelled vector is a dict with at least ``label`` and ``vector``, which maps features to weights.
"""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise
from statistics import fmean

import numpy as np

from pigeonhole.plans.inputs_sql import STOP_WORDS, VECTORS
from tests.support import run_duckdb_sql


@cache
def bucket(token):
    """Return the token's feature index: MurmurHash3 x86-32 with seed 42, modulo 2^18."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        state ^= (
            rotate_left(
                int.from_bytes(data[start : start + 4], "little") * 0xCC9E2D51, 15
            )
            * 0x1B873593
            % 2**32
        )
        if start + 4 <= len(data):
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return (state ^ state >> 16) % 2**18


def tokens(text, stop_words=frozenset(STOP_WORDS)):
    words = re.split("[\t-\r ]", text.lower())
    while text and words and not words[-1]:
        words.pop()
    return [word for word in words if word not in stop_words]


class FeaturizedCorpus:
    """TF-IDF model fitted on the labelled articles, which are stored with their vectors in ``documents``."""

    def __init__(self, articles):
        labelled = [
            row
            for row in articles
            if row["category"] is not None and row["text"] is not None
        ]
        category_counts = Counter(row["category"] for row in labelled)
        self.categories = sorted(
            category_counts, key=lambda category: (-category_counts[category], category)
        )
        labels = {
            category: float(label) for label, category in enumerate(self.categories)
        }
        doc_freqs = Counter(
            feature
            for row in labelled
            for feature in set(map(bucket, tokens(row["text"])))
        )
        n_docs = len(labelled)
        self.idf = {
            feature: math.log((n_docs + 1) / (n + 1))
            for feature, n in doc_freqs.items()
            if 2 <= n < n_docs
        }
        self.documents = [
            {**row, "label": labels[row["category"]], "vector": self.weigh(row["text"])}
            for row in labelled
        ]

    def weigh(self, text):
        return {
            f: n * self.idf[f]
            for f, n in Counter(map(bucket, tokens(text))).items()
            if f in self.idf
        }

    def name(self, label):
        return None if label is None else self.categories[int(label)]


def read_valid_vectors(data_dir):
    rows = run_duckdb_sql(data_dir, f"WITH {VECTORS} SELECT * FROM sound").to_pylist()
    return [
        {**row, "vector": {f: w for f, w in zip(row["indices"], row["weights"]) if w}}
        for row in rows
    ]


def split(rows, name):
    return [row for row in rows if row["split"] == name]


def iter_fold_splits(rows):
    """Yield ``(fold, training, validation)`` for each non-empty fold from 0 to 9."""
    assigned = [row for row in rows if row["fold"] in range(10)]
    for fold in sorted({row["fold"] for row in assigned}):
        yield fold, [row for row in assigned if row["fold"] != fold], [
            row for row in assigned if row["fold"] == fold
        ]


@cache
def chi_square_log_tail(statistic, dof):
    """Compute the chi-square log survival function using the finite series for integer degrees of freedom."""
    x = statistic / 2
    if not dof or x <= 0:
        return 0.0
    log_terms = [
        power * math.log(x) - x - math.lgamma(power + 1)
        for power in np.arange(dof % 2 / 2, dof / 2)
    ]
    if dof % 2:
        asymptotic = (
            -x - math.log(math.pi * x) / 2 + math.log1p(-1 / (2 * x) + 3 / (4 * x * x))
            if x > 700
            else None
        )
        log_terms.append(asymptotic or math.log(math.erfc(math.sqrt(x))))
    return float(np.logaddexp.reduce(log_terms))


def chi_square(rows):
    """Return ``{feature: (statistic, dof, ln p)}`` from each feature's full value-by-label contingency table."""
    labels = {label: i for i, label in enumerate({row["label"] for row in rows})}
    label_totals = np.bincount([labels[row["label"]] for row in rows])
    tables = defaultdict(lambda: defaultdict(lambda: np.zeros(len(labels))))
    for row in rows:
        for feature, weight in row["vector"].items():
            tables[feature][weight][labels[row["label"]]] += 1
    results = {}
    for feature, table in tables.items():
        observed = np.array(
            [
                counts
                for counts in [*table.values(), label_totals - sum(table.values())]
                if counts.any()
            ]
        )
        expected = np.outer(observed.sum(axis=1), label_totals) / len(rows)
        dof = (len(observed) - 1) * (len(labels) - 1)
        statistic = float(((observed - expected) ** 2 / expected).sum()) if dof else 0.0
        results[feature] = (statistic, dof, chi_square_log_tail(statistic, dof))
    return results


def select(rows, n_features):
    """Return the top features in order of chi-square p-value, padded with the lowest unused feature indices."""
    testable = sorted(
        (round(log_p, 6), feature)
        for feature, (_, dof, log_p) in chi_square(rows).items()
        if dof
    )
    return list(
        dict.fromkeys([feature for _, feature in testable] + list(range(n_features)))
    )[:n_features]


def to_dense_matrix(rows, features):
    columns = {feature: i for i, feature in enumerate(features)}
    matrix = np.zeros((len(rows), len(features)))
    for i, row in enumerate(rows):
        for feature in row["vector"].keys() & columns.keys():
            matrix[i, columns[feature]] = row["vector"][feature]
    return matrix


class NaiveBayes:
    def __init__(self, rows, smoothing=0.5, features=None):
        self.features = features or select(rows, 8000)
        self.labels = sorted({row["label"] for row in rows})
        if not rows:
            return
        values = to_dense_matrix(rows, self.features)
        labels = np.array([row["label"] for row in rows])
        self.low = values.min(axis=0)
        self.width = np.ptp(values, axis=0)
        scaled = self.scaled(rows)
        feature_sums = (
            np.array([scaled[labels == label].sum(axis=0) for label in self.labels])
            + smoothing
        )
        label_counts = (
            np.array([(labels == label).sum() for label in self.labels]) + smoothing
        )
        self.log_prior = np.log(label_counts / label_counts.sum())
        self.log_likelihood = np.log(
            feature_sums / feature_sums.sum(axis=1, keepdims=True)
        )

    def scaled(self, rows):
        values = (to_dense_matrix(rows, self.features) - self.low) / np.where(
            self.width > 0, self.width, 1
        )
        values[:, self.width == 0] = 0.5
        return values.clip(min=0)

    def answers(self, rows):
        """Return the predicted label and its probability for each row."""
        if not self.labels:
            return [(None, None)] * len(rows)
        predictions = []
        for log_joint in self.scaled(rows) @ self.log_likelihood.T + self.log_prior:
            best = np.flatnonzero(log_joint >= log_joint.max() - 1e-9)[0]
            predictions.append(
                (self.labels[best], 1 / np.exp(log_joint - log_joint[best]).sum())
            )
        return predictions

    def log_loss(self, rows):
        log_joint = self.scaled(rows) @ self.log_likelihood.T + self.log_prior
        posteriors = [
            dict(zip(self.labels, np.exp(logits - np.logaddexp.reduce(logits))))
            for logits in log_joint
        ]
        return fmean(
            -math.log(max(probs.get(row["label"], 0), 1e-15))
            for row, probs in zip(rows, posteriors)
        )

    def predict(self, rows):
        return [
            {**row, "prediction": label}
            for row, (label, _) in zip(rows, self.answers(rows))
        ]


def holdout(rows):
    return NaiveBayes(split(rows, "training")).predict(split(rows, "test"))


def predict_out_of_fold(rows):
    return [
        row
        for _, training, validation in iter_fold_splits(rows)
        for row in NaiveBayes(training).predict(validation)
    ]


def grid_scores(rows):
    """Cross-validate the Naive Bayes parameter grid, fitting each configuration independently on every fold."""
    grid = [
        (smoothing, n_features)
        for smoothing in (1.0, 0.5, 1.5)
        for n_features in (50, 4025, 8000)
    ]
    results = []
    for fold, training, validation in iter_fold_splits(rows):
        ranked_features = select(training, 8000)
        for config_no, (smoothing, n_features) in enumerate(grid if training else []):
            metrics = scores(
                NaiveBayes(training, smoothing, ranked_features[:n_features]).predict(
                    validation
                )
            )
            config = {
                "config_no": config_no,
                "fold": fold,
                "smoothing": smoothing,
                "num_features": n_features,
            }
            results.append(
                {**config, "n_rows": len(validation), "accuracy": metrics["accuracy"]}
            )
    for result in results:
        result["mean_accuracy"] = fmean(
            r["accuracy"] for r in results if r["config_no"] == result["config_no"]
        )
    return results


def tree(rows, features, max_depth=15, impurity="gini"):
    """Fit a decision tree and return its nodes, evaluating every midpoint of every feature as a split."""
    features = sorted(features)
    values = to_dense_matrix(rows, features)
    labels, codes = np.unique([row["label"] for row in rows], return_inverse=True)

    def weighted_impurity(counts):
        probs = counts[counts > 0] / counts.sum()
        return counts.sum() * (
            1 - (probs**2).sum()
            if impurity == "gini"
            else -(probs * np.log2(probs)).sum()
        )

    def build_subtree(node_id, depth, indices):
        counts = np.bincount(codes[indices], minlength=len(labels))
        majority_label = float(labels[counts.argmax()])
        node = {
            "node_id": node_id,
            "depth": depth,
            "n_rows": len(indices),
            "prediction": majority_label,
        }
        candidates, node_values = [], values[indices]
        for column in (
            np.flatnonzero(np.ptp(node_values, axis=0)) if depth < max_depth else []
        ):
            for lower, upper in pairwise(np.unique(node_values[:, column])):
                left = np.bincount(
                    codes[indices][node_values[:, column] <= lower],
                    minlength=len(labels),
                )
                gain = (
                    weighted_impurity(counts)
                    - weighted_impurity(left)
                    - weighted_impurity(counts - left)
                ) / len(indices)
                candidates.append((gain, column, float(lower + upper) / 2))
        best_gain = max((gain for gain, _, _ in candidates), default=0)
        if best_gain <= 1e-9:
            return [{**node, "feature": None, "threshold": None}]
        column, threshold = next(
            (c, t) for gain, c, t in candidates if gain >= best_gain - 1e-12
        )
        left_mask = node_values[:, column] <= threshold
        children = build_subtree(2 * node_id, depth + 1, indices[left_mask])
        children += build_subtree(2 * node_id + 1, depth + 1, indices[~left_mask])
        return [
            {**node, "feature": features[column], "threshold": threshold},
            *children,
        ]

    return build_subtree(1, 0, np.arange(len(rows))) if rows else []


def scores(predictions):
    support = Counter(row["label"] for row in predictions)
    predicted = Counter(row["prediction"] for row in predictions)
    true_positives = Counter(
        row["label"] for row in predictions if row["label"] == row["prediction"]
    )
    f1 = {
        label: 2 * true_positives[label] / n
        for label, n in (support + predicted).items()
    }
    return {
        "accuracy": true_positives.total() / len(predictions),
        "f1_macro": fmean(f1.values()),
        "f1_weighted": sum(f1[label] * n for label, n in support.items())
        / len(predictions),
    }


def studentized_range_tail(q, n_groups, dof):
    """Compute the studentized range survival function by evaluating its double integral on a uniform grid."""
    grid = np.linspace(-9, 9, 36001)
    normal_cdf = _normal_cdf_on(-9, 9, 36001)
    z = np.linspace(-8, 8, 161)
    s = (np.arange(4000) + 0.5) / 500
    density = s ** (dof - 1) * np.exp(-dof * (s**2 - 1) / 2)
    cdf_diff = np.interp(z, grid, normal_cdf) - np.interp(
        z - q * s[:, None], grid, normal_cdf
    )
    inner = (
        n_groups
        * (
            np.exp(-(z**2) / 2) / math.sqrt(2 * math.pi) * cdf_diff ** (n_groups - 1)
        ).sum(axis=1)
        * 0.1
    )
    return 1 - (density * inner).sum() / density.sum()


@cache
def _normal_cdf_on(*grid):
    return np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in np.linspace(*grid)])


def tukey_hsd(fold_scores):
    samples = defaultdict(lambda: defaultdict(list))
    for row in fold_scores:
        for metric in ("accuracy", "f1_macro", "f1_weighted"):
            samples[row["run_id"], metric][row["classifier"]].append(row[metric])
    for (run_id, metric), groups in samples.items():
        sum_sq = {
            name: float(np.var(sample)) * len(sample) for name, sample in groups.items()
        }
        ssw = sum(sum_sq.values())
        dof = sum(map(len, groups.values())) - len(groups)
        for a, b in combinations(sorted(groups), 2):
            mean_a = fmean(groups[a])
            mean_b = fmean(groups[b])
            n_a = len(groups[a])
            n_b = len(groups[b])
            diff = mean_a - mean_b if abs(mean_a - mean_b) > 1e-12 else 0.0
            se = t = p_value = hedges = None
            if ssw >= 1e-12:
                se = math.sqrt(ssw / dof * (1 / n_a + 1 / n_b))
                t = diff / se
                p_value = max(
                    float(
                        studentized_range_tail(math.sqrt(2) * abs(t), len(groups), dof)
                    ),
                    1e-4,
                )
            if sum_sq[a] + sum_sq[b] >= 1e-12:
                hedges = (
                    diff
                    / math.sqrt((sum_sq[a] + sum_sq[b]) / (n_a + n_b - 2))
                    * (1 - 3 / (4 * (n_a + n_b) - 9))
                )
            pair = {
                "run_id": run_id,
                "metric": metric,
                "a": a,
                "b": b,
                "mean_a": mean_a,
                "mean_b": mean_b,
            }
            yield {
                **pair,
                "diff": diff,
                "se": se,
                "t": t,
                "p_value": p_value,
                "hedges": hedges,
            }
