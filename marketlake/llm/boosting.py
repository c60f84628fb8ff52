"""Gradient-boosted decision trees, trained on a small table and scored as a single SQL expression.

Trees take Newton steps on the logistic loss (Friedman, "Greedy Function Approximation", 2001), and
their sum is calibrated to a probability with Platt scaling (1999).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from marketlake.functions.sql import literal

# Added to each leaf's Hessian sum, which shrinks leaves with few examples towards zero.
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, feature_exprs: Sequence[str]) -> str:
        return literal(self.value)


@dataclass(frozen=True)
class SplitNode:
    feature: int
    threshold: float
    low: "Leaf | Split"
    high: "Leaf | Split"

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.where(
            features[:, self.feature] <= self.threshold,
            self.low.predict(features),
            self.high.predict(features),
        )

    def sql(self, feature_exprs: Sequence[str]) -> str:
        condition = f"{feature_exprs[self.feature]} <= {literal(self.threshold)}"
        return f"IF({condition}, {self.low.sql(feature_exprs)}, {self.high.sql(feature_exprs)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose log odds are ``slope`` times the sum of the trees, plus ``offset``."""

    trees: tuple[Leaf | SplitNode, ...]
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margin(features) + self.offset)

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Return a SQL expression for the probability, given a SQL expression for each feature."""
        tree_scores = (
            f"array({', '.join(tree.sql(feature_exprs) for tree in self.trees)})"
        )
        margin = f"aggregate({tree_scores}, 0D, (sum, vote) -> sum + vote)"
        return f"1 / (1 + exp(-({literal(self.slope)} * {margin} + {literal(self.offset)})))"

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return the same trees with Platt scaling fitted on held-out examples."""
        num_positive = labels.sum()
        num_negative = (~labels).sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        inputs = np.column_stack([self.margin(features), np.ones(len(features))])
        prior_weights = np.array([1.0, 0.0])
        weights = np.zeros(2)
        for _ in range(50):
            probs = _sigmoid(inputs @ weights)
            gradient = inputs.T @ (probs - targets) + L2_REGULARIZATION * (
                weights - prior_weights
            )
            weights -= np.linalg.solve(
                inputs.T * probs * (1 - probs) @ inputs + L2_REGULARIZATION * np.eye(2),
                gradient,
            )
        return BoostedTrees(self.trees, *weights.tolist())


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit each tree to the residuals of the previous ones. With no training rows, the model predicts 0.5."""
    trees, margin = [], np.zeros(len(features))
    for _ in range(rounds):
        probs = _sigmoid(margin)
        trees.append(
            _fit_tree(
                features, learning_rate * (labels - probs), probs * (1 - probs), depth
            )
        )
        margin += trees[-1].predict(features)
    return BoostedTrees(tuple(trees))


def _fit_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Leaf | SplitNode:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + L2_REGULARIZATION) + 1e-6
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        left_residual, left_hessian = (
            np.bincount(bins, weights).cumsum()[:-1]
            for weights in (residuals, hessians)
        )
        scores = left_residual**2 / (left_hessian + L2_REGULARIZATION)
        scores += (residual_sum - left_residual) ** 2 / (
            hessian_sum - left_hessian + L2_REGULARIZATION
        )
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_split = (feature, float(values[scores.argmax() :][:2].mean()))
    if best_split is None:
        return Leaf(round(float(residual_sum / (hessian_sum + L2_REGULARIZATION)), 6))
    is_left = features[:, best_split[0]] <= best_split[1]
    return SplitNode(
        *best_split,
        *(
            _fit_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
            for mask in (is_left, ~is_left)
        ),
    )


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, above which the examples reach ``min_precision``."""
    for threshold in np.unique(np.append(np.maximum(probabilities, 0.5), 0.5)).tolist():
        selected_labels = labels[probabilities > threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            return threshold
    return 1.0


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
