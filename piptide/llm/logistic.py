"""Logistic regression with sparse features and soft labels, fitted on a bounded sample using Newton's method."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np

_NEWTON_STEPS = 50
_SOLVER_STEPS = 200
_TOLERANCE = 1e-6


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> Self:
        row, column = np.nonzero(dense)
        return cls(row, column, dense[row, column], dense.shape)

    def beside(self, other: Self) -> Self:
        pairs = (
            (self.row, other.row),
            (self.column, other.column + self.shape[1]),
            (self.value, other.value),
        )
        return type(self)(
            *map(np.concatenate, pairs), (self.shape[0], self.shape[1] + other.shape[1])
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system with the conjugate gradient method, which needs only matrix-vector products."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_SOLVER_STEPS):
        squared_norm = residual @ residual
        if squared_norm <= _TOLERANCE**2 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution


def fit_logistic(
    features: SparseFeatures,
    labels: np.ndarray,
    prior: np.ndarray,
    penalty: np.ndarray | float,
) -> np.ndarray:
    """Return the weights that minimise log loss with L2 regularisation towards `prior`, or `prior` for empty input."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = features.times(weights)
        return (np.logaddexp(0, margins) - labels * margins).sum() + (
            penalty * (weights - prior) ** 2
        ).sum() / 2

    def hessian_vector_product(
        variances: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        return (
            features.transposed_times(variances * features.times(direction))
            + penalty * direction
        )

    weights = prior.astype(np.float64)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        current_loss = compute_loss(weights)
        gradient = features.transposed_times(probs - labels) + penalty * (
            weights - prior
        )
        step = _solve_conjugate_gradient(
            partial(hessian_vector_product, probs * (1 - probs)), gradient
        )
        while compute_loss(weights - step) > current_loss:
            step = step / 2
        weights = weights - step
        if gradient @ step < _TOLERANCE:
            break
    return weights
