"""Fit small convex models to a bounded sample of labelled rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from carelake.llm import arrays

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 12
_MAX_STEP_HALVINGS = 30


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads would compete with Spark for CPU cores."""
    return np.einsum("i,i", left, right)


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton search direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / _dot(gradient_delta, gradient_delta)
    else:
        direction /= 1 + np.sqrt(_dot(gradient, gradient))
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - _dot(gradient_delta, direction) / curvature)
    return direction


def minimize(
    objective: Objective, n_params: int, max_iterations: int = 100
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS; ``objective`` returns (value, gradient)."""
    params = np.zeros(n_params)
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(max_iterations):
        step = _descent_direction(gradient, history)
        for _ in range(_MAX_STEP_HALVINGS):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        if value - new_value <= 1e-6 * abs(value):
            break
        gradient_delta = new_gradient - gradient
        history.append((step, gradient_delta, _dot(step, gradient_delta)))
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic (sigmoid) function."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row matrix: column indices, values and row offsets (``bounds``)."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    width: int

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    @property
    def shape(self) -> tuple[int, int]:
        """The number of rows and columns."""
        return len(self.bounds) - 1, self.width

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        products = vector[self.columns].astype(float, copy=False)
        products *= self.values
        return arrays.segment_sums(products, self.bounds)

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        products = np.repeat(vector.astype(float), np.diff(self.bounds))
        products *= self.values
        return np.bincount(self.columns, products, self.width)


Features = np.ndarray | CsrMatrix


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    def __reduce__(self) -> tuple:
        """Serialize only nonzero weights for the executors, since most hashed features have none."""
        indices = np.flatnonzero(self.weights).astype(np.int32)
        return self.from_sparse, (
            indices,
            self.weights[indices],
            len(self.weights),
            self.bias,
        )

    @classmethod
    def from_sparse(
        cls, indices: np.ndarray, values: np.ndarray, width: int, bias: float
    ) -> LogisticModel:
        """Build a model with weights ``values`` at ``indices`` and zero elsewhere."""
        weights = np.zeros(width)
        weights[indices] = values
        return cls(weights, bias)

    @classmethod
    def fit(
        cls, features: Features, labels: np.ndarray, penalty: float = 1.0
    ) -> LogisticModel:
        """Fit with L2 regularization on the weights and bias, so a solution always exists."""

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = cls(params[:-1], params[-1]).log_odds(features)
            errors = probability(log_odds) - labels
            log_loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            gradient = np.append(errors @ features, errors.sum())
            return (
                log_loss + penalty / 2 * _dot(params, params),
                gradient + penalty * params,
            )

        best_params = minimize(loss, features.shape[1] + 1)
        return cls(best_params[:-1], best_params[-1])

    def log_odds(self, features: Features) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return features @ self.weights + self.bias
