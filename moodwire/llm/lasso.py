"""L1-regularized logistic regression, which produces sparse weights."""

import math

import numpy as np

from moodwire.llm.trees import base_log_odds, sigmoid

# The fit has converged when no KKT violation exceeds this fraction of the penalty.
_TOLERANCE = 0.02
_MIN_CURVATURE = 1e-6


def fit(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty * sum(|w|)``.

    Each Newton step is solved by coordinate descent, then halved until it does not increase the
    objective. Empty or single-class labels yield an intercept-only model.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive")
    weights = np.r_[base_log_odds(labels), np.zeros(features.shape[1])]
    if len(np.unique(labels)) < 2:
        return weights[0], weights[1:]
    # Centring largely decouples the features from the intercept, which speeds up convergence.
    means = features.mean(axis=0)
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    design_matrix[:, 1:] -= means
    penalties = np.r_[0.0, np.full(features.shape[1], penalty)]

    def objective(coefs: np.ndarray) -> float:
        margins = design_matrix @ coefs
        return np.mean(
            np.logaddexp(0, margins) - labels * margins
        ) + penalties @ np.abs(coefs)

    while True:
        probabilities = sigmoid(design_matrix @ weights)
        gradient = (probabilities - labels) @ design_matrix / len(labels)
        violations = _compute_kkt_violations(weights, gradient, penalties)
        if violations.max() <= _TOLERANCE * penalty:
            return weights[0] - means @ weights[1:], weights[1:]
        active_set = np.flatnonzero((violations > 0) | (weights != 0))
        curvatures = np.maximum(
            probabilities * (1 - probabilities), _MIN_CURVATURE
        ) / len(labels)
        scaled_design = design_matrix[:, active_set]
        scaled_design *= np.sqrt(curvatures)[:, None]
        new_weights = weights.copy()
        new_weights[active_set] = _run_coordinate_descent(
            weights[active_set],
            gradient[active_set],
            scaled_design.T @ scaled_design,
            penalties[active_set],
            violations.max() / 10,
        )
        while objective(new_weights) > objective(weights):
            new_weights = (new_weights + weights) / 2
        weights = new_weights


def _run_coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic, updating the coordinate with the worst KKT violation."""
    while (
        violations := _compute_kkt_violations(weights, gradient, penalties)
    ).max() > tolerance:
        index = violations.argmax()
        rho = hessian[index, index] * weights[index] - gradient[index]
        new_weight = (
            math.copysign(max(abs(rho) - penalties[index], 0), rho)
            / hessian[index, index]
        )
        gradient += (new_weight - weights[index]) * hessian[index]
        weights[index] = new_weight
    return weights


def _compute_kkt_violations(
    weights: np.ndarray, gradient: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Compute each coordinate's violation of the KKT optimality conditions."""
    violations_at_zero = np.maximum(np.abs(gradient) - penalties, 0)
    return np.where(
        weights == 0,
        violations_at_zero,
        np.abs(gradient + penalties * np.sign(weights)),
    )
