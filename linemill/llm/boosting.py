"""Gradient-boosted trees for binary classification, fitted on a bounded sample of rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5
_MIN_LEAF_ROWS = 2
_SUBSAMPLE_FRACTION = 0.6


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: int
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy the condition."""
        return (features[:, self.feature] > self.threshold) == self.above


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or an internal node whose ``branches`` partition the rows."""

    value: float = 0.0
    branches: tuple[tuple[Condition, Tree], ...] = ()

    def predict(self, features: np.ndarray) -> np.ndarray | float:
        """Return the leaf value for each row."""
        if not self.branches:
            return self.value
        (condition, left), (_, right) = self.branches
        predictions = left.predict(features), right.predict(features)
        return np.where(condition.holds(features), *predictions)

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path from the root to each non-root node."""
        for condition, subtree in self.branches:
            yield (condition,)
            yield from ((condition, *path) for path in subtree.paths())


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log odds of class 1."""

    bias: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        *,
        trees: int,
        depth: int,
        rate: float,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, with seeded row and feature subsampling."""
        rng = np.random.default_rng(0)
        bias = prior_log_odds(labels)
        margins, ensemble = np.full(len(labels), bias), []
        num_features = features.shape[1]
        for _ in range(trees):
            row_mask = rng.random(len(labels)) < _SUBSAMPLE_FRACTION
            columns = rng.permutation(num_features)[
                : int(np.ceil(_SUBSAMPLE_FRACTION * num_features))
            ]
            probs = sigmoid(margins[row_mask])
            grad_hess = np.column_stack([labels[row_mask] - probs, probs * (1 - probs)])
            ensemble.append(
                _grow_tree(features[row_mask], grad_hess, columns, depth, rate)
            )
            margins += ensemble[-1].predict(features)
        return cls(bias, tuple(ensemble))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each row."""
        base_margins = np.full(len(features), self.bias)
        return sum((tree.predict(features) for tree in self.trees), base_margins)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log odds of class 1, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _grow_tree(
    features: np.ndarray,
    grad_hess: np.ndarray,
    columns: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    """Grow a tree recursively. ``grad_hess`` holds each row's negative gradient and Hessian."""
    split = _find_best_split(features, grad_hess, columns) if depth else None
    if split is None:
        residual_sum, hessian_sum = grad_hess.sum(axis=0)
        return Tree(float(rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY)))
    branches = []
    for above in (False, True):
        condition = Condition(split[0], above, split[1])
        row_mask = condition.holds(features)
        branches.append(
            (
                condition,
                _grow_tree(
                    features[row_mask], grad_hess[row_mask], columns, depth - 1, rate
                ),
            )
        )
    return Tree(branches=tuple(branches))


def _find_best_split(
    features: np.ndarray, grad_hess: np.ndarray, columns: np.ndarray
) -> tuple[int, float] | None:
    """Return the highest-gain feature and midpoint threshold, or None if no split qualifies."""
    if len(features) < 2 * _MIN_LEAF_ROWS:
        return None
    order = np.argsort(features[:, columns], axis=0, kind="stable")
    values = np.take_along_axis(features[:, columns], order, axis=0)
    splits = np.arange(_MIN_LEAF_ROWS - 1, len(features) - _MIN_LEAF_ROWS)
    left = np.cumsum(grad_hess[order], axis=0)[splits]
    total = grad_hess.sum(axis=0)
    gains = _leaf_score(left) + _leaf_score(total - left) - _leaf_score(total)
    gains[values[splits] == values[splits + 1]] = 0
    best, column = np.unravel_index(np.argmax(gains), gains.shape)
    if gains[best, column] < _MIN_SPLIT_GAIN:
        return None
    return int(columns[column]), float(
        values[splits[best] : splits[best] + 2, column].mean()
    )


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _LEAF_L2_PENALTY)
