"""Lasso logistic regression on a matrix of bounded size (Friedman, Hastie and Tibshirani, JSS 2010)."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 100, 50, 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the bias and weights that minimise mean log loss plus ``penalty`` times the L1 norm of the weights.

    Row i represents ``counts[i]`` examples, of which the fraction ``labels[i]`` is positive.
    """
    design = np.column_stack([np.ones(len(features)), features])
    sample_weights = counts / counts.sum()
    penalties = np.append(0, np.full(features.shape[1], penalty))

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return sample_weights @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + 1e-10 * np.eye(len(weights))
        step = (
            _descend(
                weights,
                design.T @ (sample_weights * (probs - labels)),
                hessian,
                penalties,
            )
            - weights
        )
        prev_loss = loss(weights)
        while loss(weights + step) > prev_loss and np.abs(step).max() > _TOLERANCE:
            step /= 2
        weights = weights + step
        if prev_loss - loss(weights) < _TOLERANCE * prev_loss:
            break
    return float(weights[0]), weights[1:]


def _descend(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent with soft thresholding on the quadratic approximation around ``initial_weights``."""
    weights = initial_weights.copy()
    for _ in range(_SWEEPS):
        prev_weights = weights.copy()
        for i in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[i, i] * weights[i] - gradient[i]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[i], 0) / hessian[i, i]
            gradient = gradient + hessian[i] * (new_weight - weights[i])
            weights[i] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
