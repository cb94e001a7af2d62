"""Gradient-boosted trees for binary classification, stored as flat node arrays."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS = 255
_L2_PENALTY = 1.0
# Prior probability that a text is high quality, weighted as one pseudo-observation.
_PRIOR = 0.9


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. Each tree uses a seeded random ``feature_share`` of the features."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 3
    min_gain: float = 1.0
    feature_share: float = 0.6
    seed: int = 0


class Forest(NamedTuple):
    """A flattened tree ensemble. A row goes left if its feature is at most the node's threshold.

    Both children of a leaf point to the leaf itself, so traversal takes a fixed number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    intercept: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized across rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return sigmoid(self.intercept + self.value[nodes].sum(axis=1))


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit trees by Newton steps on the logistic loss.

    ``monotone_constraints`` has one entry per feature: 1 for non-decreasing, -1 for non-increasing
    and 0 for unconstrained. With no training rows, the model predicts the prior.
    """
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), params)
    intercept = base_log_odds(labels)
    margins = np.full(len(labels), intercept)
    rng = np.random.default_rng(params.seed)
    n_features, roots = features.shape[1], []
    for _ in range(params.trees):
        probs = sigmoid(margins)
        columns = np.sort(
            rng.permutation(n_features)[: math.ceil(params.feature_share * n_features)]
        )
        roots.append(len(builder.nodes))
        margins += builder.add_tree(probs - labels, probs * (1 - probs), columns)
    return Forest(
        *map(np.array, zip(*builder.nodes)), np.array(roots), params.depth, intercept
    )


def base_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1."""
    positive_rate = (labels.sum() + _PRIOR) / (len(labels) + 1)
    return math.log(positive_rate / (1 - positive_rate))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle_value: float


class _TreeBuilder:
    """Builds trees into a shared node list using histogram-based split finding."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        params: BoostingParams,
    ) -> None:
        self.nodes: list[tuple] = []
        self._features = features
        self._directions = monotone_constraints
        self._settings = params
        self._bins = np.column_stack([_assign_bins(column) for column in features.T])

    def add_tree(
        self, gradients: np.ndarray, hessians: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Fit a tree to the gradients and Hessians of the loss and return each row's leaf value."""
        predictions = np.zeros(len(gradients))

        def build_subtree(
            rows: np.ndarray, depth: int, lower: float, upper: float
        ) -> int:
            node = len(self.nodes)
            optimal_value = _optimal_leaf_value(
                gradients[rows].sum(), hessians[rows].sum(), lower, upper
            )
            predictions[rows] = value = self._settings.learning_rate * optimal_value
            self.nodes.append((0, 0.0, node, node, value))
            if depth == self._settings.depth:
                return node
            split = self._best_split(
                rows, gradients[rows], hessians[rows], columns, lower, upper
            )
            if split is None:
                return node
            goes_left = self._bins[rows, split.feature] <= split.last_left_bin
            values = self._features[rows, split.feature]
            threshold = (values[goes_left].max() + values[~goes_left].min()) / 2
            # Under a monotone constraint, all leaves on one side stay below those on the other.
            below = (lower, split.middle_value)
            above = (split.middle_value, upper)
            bounds = {
                1: (below, above),
                -1: (above, below),
                0: ((lower, upper), (lower, upper)),
            }
            left_bounds, right_bounds = bounds[self._directions[split.feature]]
            left = build_subtree(rows[goes_left], depth + 1, *left_bounds)
            right = build_subtree(rows[~goes_left], depth + 1, *right_bounds)
            self.nodes[node] = (split.feature, threshold, left, right, 0.0)
            return node

        build_subtree(np.arange(len(gradients)), 0, -math.inf, math.inf)
        return predictions

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        columns: np.ndarray,
        lower: float,
        upper: float,
    ) -> _Split | None:
        bins = [self._bins[rows, column] for column in columns]
        histogram_weights = (gradients, hessians, None)
        histograms = [
            [np.bincount(b, weights, _BINS) for b in bins]
            for weights in histogram_weights
        ]
        left = np.cumsum(histograms, axis=2)
        total = left[:, :, -1:]
        right = total - left

        def evaluate_leaf(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            value = _optimal_leaf_value(sums[0], sums[1], lower, upper)
            return value, sums[0] * value + (sums[1] + _L2_PENALTY) * value**2 / 2

        (left_value, left_loss), (right_value, right_loss) = evaluate_leaf(
            left
        ), evaluate_leaf(right)
        is_valid = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        is_valid &= self._directions[columns, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid, evaluate_leaf(total)[1] - left_loss - right_loss, -math.inf
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < self._settings.min_gain:
            return None
        return _Split(
            columns[best[0]], best[1], (left_value[best] + right_value[best]) / 2
        )


def _optimal_leaf_value(
    gradient: np.ndarray, hessian: np.ndarray, lower: float, upper: float
) -> np.ndarray:
    return np.clip(-gradient / (hessian + _L2_PENALTY), lower, upper)


def _assign_bins(values: np.ndarray) -> np.ndarray:
    """Return bin indices. Half the edges are quantiles and half are uniform, to cover data gaps."""
    if not len(values):
        return np.zeros(0, np.uint8)
    fractions = np.linspace(0, 1, _BINS // 2)
    edges = np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )
    return np.searchsorted(edges, values).astype(np.uint8)
