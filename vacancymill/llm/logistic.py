"""Logistic regression on a bounded sample of sparse rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix of the given ``shape`` in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class RowSparseMatrix:
    """A sparse matrix stored as each row's distinct column indices and their values.

    Products are computed row by row to avoid large temporary arrays when rows have many entries.
    """

    rows: list[tuple[np.ndarray, np.ndarray]]
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.array(
            [(values * weights.take(columns)).sum() for columns, values in self.rows]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        total = np.zeros(self.shape[1])
        for (columns, values), factor in zip(self.rows, vector, strict=True):
            np.add.at(total, columns, values * factor)
        return total


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: CooMatrix | RowSparseMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the weighted log loss with L2 regularisation.

    Targets may be probabilities. The bias is regularised just enough to stay finite when all
    targets are in the same class.
    """
    penalties = np.append(np.full(features.shape[1], l2_penalty), 0.01)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.times(params[:-1]) + params[-1]
        loss = sample_weights @ (np.logaddexp(0, margins) - targets * margins)
        errors = sample_weights * (sigmoid(margins) - targets)
        gradient = np.append(features.transposed_times(errors), errors.sum())
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    solution = _minimise_lbfgs(objective, np.zeros(len(penalties)))
    return solution[:-1], float(solution[-1])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while True:
        step = _quasi_newton_step(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while (
            new_loss > loss + 1e-4 * (gradient @ step)
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if not loss - new_loss > _TOLERANCE * max(1.0, loss):
            return params + step
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        step += (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
    return step
