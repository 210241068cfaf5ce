"""L2-regularised logistic regression on a bounded sparse sample, using a truncated Newton solver.

A classifier chain needs one fit per category and fold. MLlib would launch a Spark job for every
iteration of every fit.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

_GRADIENT_TOLERANCE = 1e-3


class SparseFeatures(NamedTuple):
    """A sparse matrix of shape ``(examples, width)`` in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    examples: int
    width: int

    def only(self, column_mask: np.ndarray) -> Self:
        """Return a matrix with only the columns selected by a boolean mask."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        return SparseFeatures(
            self.rows[entry_mask],
            new_indices[self.columns[entry_mask]],
            self.values[entry_mask],
            self.examples,
            column_mask.sum(),
        )

    def beside(self, column: np.ndarray) -> Self:
        """Return a matrix with ``column`` appended."""
        new_entries = (
            np.arange(self.examples),
            np.full(self.examples, self.width),
            column,
        )
        return SparseFeatures(
            *map(np.append, self[:3], new_entries), self.examples, self.width + 1
        )

    def margins(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row, ``X @ coefficients``."""
        return np.bincount(
            self.rows, self.values * coefficients[self.columns], self.examples
        )

    def totals(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column, ``X.T @ row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradient, to a relative residual of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in rhs:
        product = matvec(direction)
        prev_residual_sq = residual @ residual
        step_size = prev_residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 0.01 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / prev_residual_sq * direction
    return solution


def fit_logistic(
    features: SparseFeatures,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float,
    max_iterations: int,
) -> tuple[np.ndarray, float]:
    """Minimise the L2-regularised weighted log loss; return the coefficients and unpenalised intercept."""
    features, penalties = features.beside(np.ones(features.examples)), np.append(
        np.full(features.width, l2_penalty), 0
    )

    def compute_loss(coefficients: np.ndarray) -> float:
        margins = features.margins(coefficients)
        return (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + penalties @ coefficients**2 / 2
        )

    params = np.zeros(features.width)
    for _ in range(max_iterations):
        probabilities = sigmoid(features.margins(params))
        gradient = (
            features.totals(weights * (probabilities - labels)) + penalties * params
        )
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break
        curvature, current_loss = weights * probabilities * (
            1 - probabilities
        ), compute_loss(params)
        step = _conjugate_gradient(
            lambda v: features.totals(curvature * features.margins(v)) + penalties * v,
            gradient,
        )
        while compute_loss(params - step) > current_loss:
            step /= 2
        params -= step
    return params[:-1], float(params[-1])
