"""A binary decision tree classifier, trained on a small labelled dataset for batch prediction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A tree node: either a leaf that predicts `verdict`, or a binary split on `feature`."""

    verdict: bool
    feature: int | None = None
    threshold: float = 0.0
    at_most: DecisionTree | None = None
    above: DecisionTree | None = None

    @property
    def tests(self) -> int:
        """The number of internal (split) nodes."""
        return 0 if self.feature is None else 1 + self.at_most.tests + self.above.tests

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict a label for each row of the feature matrix."""
        predictions = np.full(len(samples), self.verdict)
        if self.feature is not None and len(samples):
            is_left = samples[:, self.feature] <= self.threshold
            predictions[is_left] = self.at_most.predict(samples[is_left])
            predictions[~is_left] = self.above.predict(samples[~is_left])
        return predictions


def fit_tree(
    samples: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> DecisionTree:
    """Fit a tree by greedily choosing the split that most reduces Gini impurity.

    Leaves have at least `min_leaf` samples, and a subtree is pruned unless it also gains that many
    correct predictions per split. Tied labels and empty input both predict true. Ties between
    splits go to the lowest feature index.
    """
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or len(labels) < 2 * min_leaf or labels.all() or not labels.any():
        return DecisionTree(majority_label)
    splits = [_find_best_split(column, labels, min_leaf) for column in samples.T]
    feature = int(np.argmin([impurity for impurity, _ in splits]))
    impurity, threshold = splits[feature]
    if impurity >= _weighted_gini_impurity(labels.sum(), len(labels)):
        return DecisionTree(majority_label)
    is_left = samples[:, feature] <= threshold
    children = [
        fit_tree(samples[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_left, ~is_left)
    ]
    tree = DecisionTree(majority_label, feature, threshold, *children)
    error_reduction = (tree.predict(samples) == labels).sum() - (
        labels == majority_label
    ).sum()
    return (
        tree
        if error_reduction >= min_leaf * tree.tests
        else DecisionTree(majority_label)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return `(impurity, threshold)` for the lowest-impurity split on one feature."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    n_positive_left = np.cumsum(labels[order])[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    impurity = _weighted_gini_impurity(
        n_positive_left, n_left
    ) + _weighted_gini_impurity(labels.sum() - n_positive_left, n_right)
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_leaf)] = (
        np.inf
    )
    best_idx = np.argmin(impurity)
    return float(impurity[best_idx]), float(values[best_idx : best_idx + 2].mean())


def _weighted_gini_impurity(
    n_positive: np.ndarray | int, n_samples: np.ndarray | int
) -> np.ndarray | float:
    return n_positive * (n_samples - n_positive) / n_samples
