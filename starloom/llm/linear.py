"""Linear classifiers, fitted on the features of a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-5
CALIBRATION_PENALTY = 0.3

# Returns the objective value and its gradient at a given point.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum's summation order does not depend on a row's position in the batch.
        return (
            np.einsum("ij,j->i", features, self.weights.astype(features.dtype))
            + self.bias
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins, dtype=np.float64))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    weights: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit a logistic regression model to targets in [0, 1]."""

    def loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
        sample_losses = np.logaddexp(0, margins) - targets * margins
        return np.sum(weights * sample_losses), weights * (sigmoid(margins) - targets)

    return _fit(features, loss, penalty)


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, penalty: float
) -> LinearModel:
    """Fit a support vector machine with squared hinge loss."""
    signs = np.where(is_positive, 1.0, -1.0)

    def loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
        slack = (1 - signs * margins).clip(min=0)
        return slack @ slack / 2, -signs * slack

    return _fit(features, loss, penalty)


def calibrate(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> LinearModel:
    """Fit Platt scaling from score columns to log odds, using the given sample weights.

    Targets are smoothed away from 0 and 1 to avoid overconfidence on small, well-separated samples.
    """
    n_pos = np.count_nonzero(is_positive)
    targets = np.where(
        is_positive, (n_pos + 1) / (n_pos + 2), 1 / (len(is_positive) - n_pos + 2)
    )
    weights = weights / weights.mean()
    return fit_logistic(
        scores.astype(np.float64), targets, CALIBRATION_PENALTY, weights
    )


def _fit(features: np.ndarray, loss: Objective, penalty: float) -> LinearModel:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        value, margin_grads = loss(features @ weights.astype(features.dtype) + bias)
        gradient = margin_grads.astype(features.dtype) @ features + penalty * weights
        return value + penalty * (weights @ weights) / 2, np.append(
            gradient, margin_grads.sum()
        )

    solution = _minimise(objective, np.zeros(features.shape[1] + 1))
    return LinearModel(solution[:-1], solution[-1])


def _minimise(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimise a smooth convex objective using L-BFGS with backtracking line search."""
    value, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            if -(gradient @ step) <= TOLERANCE * max(value, TOLERANCE):
                return params
            next_value, next_gradient = objective(params + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (grad_delta := next_gradient - gradient) > 0:
            history.append((step, grad_delta))
        params = params + step
        value = next_value
        gradient = next_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - grad_delta @ result / (step @ grad_delta)) * step
    return result
