"""A classification tree (CART) for training sets of a few thousand rows, with cheap inference inside a task."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A tree node: either a leaf that predicts `label`, or a split that routes rows with feature <= threshold to `low`."""

    label: bool
    feature: int = 0
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict a label for each row of the feature matrix."""
        labels = np.full(len(features), self.label)
        if self.low and len(features):
            is_low = features[:, self.feature] <= self.threshold
            labels[is_low], labels[~is_low] = self.low.predict(
                features[is_low]
            ), self.high.predict(features[~is_low])
        return labels


def _gini(num_positives: np.ndarray, num_samples: np.ndarray) -> np.ndarray:
    return num_positives * (num_samples - num_positives) / num_samples


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int = 2,
    first_levels: np.ndarray | int = 0,
) -> Tree:
    """Fit a tree greedily by Gini impurity. Ties go to the earlier feature; empty input gives a leaf predicting False.

    `first_levels` gives, for each feature, the minimum depth at which it may be used in a split.
    """
    num_samples = len(labels)
    num_positives = int(labels.sum())
    leaf = Tree(2 * num_positives > num_samples)
    if not max_depth or num_positives in (0, num_samples):
        return leaf
    best_impurity = _gini(num_positives, num_samples)
    best_split = None
    for feature in np.flatnonzero(
        np.broadcast_to(first_levels, features.shape[1]) <= 0
    ).tolist():
        order = np.argsort(column := features[:, feature])
        values = column[order]
        cum_positives = np.cumsum(labels[order])
        cuts = np.flatnonzero(values[:-1] < values[1:]) + 1
        cuts = cuts[
            (cuts >= min_samples_leaf) & (num_samples - cuts >= min_samples_leaf)
        ]
        impurity = _gini(cum_positives[cuts - 1], cuts) + _gini(
            num_positives - cum_positives[cuts - 1], num_samples - cuts
        )
        if len(cuts) and impurity.min() < best_impurity - 1e-9:
            best_impurity = impurity.min()
            best_cut = cuts[impurity.argmin()]
            best_split = feature, float(values[best_cut - 1] + values[best_cut]) / 2
    if best_split is None:
        return leaf
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        fit_tree(
            features[mask],
            labels[mask],
            max_depth - 1,
            min_samples_leaf,
            first_levels - 1,
        )
        for mask in (is_low, ~is_low)
    )
    return Tree(leaf.label, *best_split, *children)
