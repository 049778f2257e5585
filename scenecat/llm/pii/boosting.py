"""Gradient-boosted trees over count-weighted integer features, exportable as a SQL expression."""

from typing import NamedTuple

import numpy as np

from scenecat.llm.arrays import sigmoid

_NUM_TREES = 40
_MAX_DEPTH = 4
_LEARNING_RATE = 0.4
_L2 = 1.0
_MIN_GAIN = 0.5
_NEWTON_STEPS = 30


class Examples(NamedTuple):
    """Distinct feature vectors with their total and positive-label counts."""

    features: np.ndarray
    counts: np.ndarray
    positives: np.ndarray

    def where(self, mask: np.ndarray) -> "Examples":
        """Return the examples selected by ``mask``."""
        return Examples(*(field[mask] for field in self))


class _Split(NamedTuple):
    feature: int
    limit: int
    low: "_Split | float"
    high: "_Split | float"


class BoostedTrees(NamedTuple):
    """Tree ensemble whose calibrated log-odds are ``slope * sum(tree outputs) + intercept``."""

    trees: list[_Split | float]
    slope: float
    intercept: float

    @classmethod
    def fit(cls, training: Examples, calibration: Examples) -> "BoostedTrees":
        """Fit trees with Newton boosting on logistic loss, then calibrate with Platt scaling."""
        trees = []
        margins = np.zeros(len(training.counts))
        for _ in range(_NUM_TREES):
            probs = sigmoid(margins)
            gradients = training.counts * probs - training.positives
            hessians = training.counts * probs * (1 - probs)
            trees.append(_grow_tree(training.features, gradients, hessians, _MAX_DEPTH))
            margins += _predict_tree(trees[-1], training.features)
        calibration_margins = sum(
            _predict_tree(tree, calibration.features) for tree in trees
        )
        return cls(trees, *_fit_platt_scaling(calibration_margins, calibration))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of ``features``."""
        margins = sum(_predict_tree(tree, features) for tree in self.trees)
        return sigmoid(self.slope * margins + self.intercept)

    def sql(self, features: str) -> str:
        """Return SQL for the positive-class probability of the integer array ``features``."""
        margin = " + ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope}D * ({margin}) + {self.intercept}D)))"


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> _Split | float:
    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    best_score = grad_sum**2 / (hess_sum + _L2) + _MIN_GAIN
    best_split = None
    for feature, values in enumerate(features.T if depth and len(features) else ()):
        left_gradients = np.bincount(values, gradients).cumsum()
        left_hessians = np.bincount(values, hessians).cumsum()
        scores = left_gradients**2 / (left_hessians + _L2)
        scores += (grad_sum - left_gradients) ** 2 / (hess_sum - left_hessians + _L2)
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return round(float(-_LEARNING_RATE * grad_sum / (hess_sum + _L2)), 4)
    left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[m], gradients[m], hessians[m], depth - 1)
        for m in (left, ~left)
    )
    return _Split(*best_split, *children)


def _predict_tree(tree: _Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, _Split):
        return np.full(len(features), tree)
    left = features[:, tree.feature] <= tree.limit
    return np.where(
        left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: _Split | float, features: str) -> str:
    if not isinstance(tree, _Split):
        return f"{tree}D"
    branches = (
        f"{_tree_to_sql(tree.low, features)}, {_tree_to_sql(tree.high, features)}"
    )
    return f"if({features}[{tree.feature}] <= {tree.limit}, {branches})"


def _fit_platt_scaling(margins: np.ndarray, examples: Examples) -> list[float]:
    """Fit an L2-regularised logistic regression on the margins and return [slope, intercept]."""
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = (
            design.T @ (examples.counts * probs - examples.positives) + _L2 * coefs
        )
        hessian = (design.T * (examples.counts * probs * (1 - probs))) @ design
        coefs -= np.linalg.solve(hessian + _L2 * np.eye(2), gradient)
    return coefs.tolist()
