"""Cumulative-link regression: P(grade >= k) = sigmoid(x . w - t_k), with shared w and thresholds t_1 < t_2 < ..."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

HISTORY, MAX_STEPS, TOLERANCE = 10, 200, 1e-7


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with backtracking line search. `objective` returns (value, gradient)."""
    value, gradient = objective(params)
    history = deque(maxlen=HISTORY)
    for _ in range(MAX_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (gradient, gradient * (1 + np.linalg.norm(gradient)))
        )
        direction = direction * (
            step @ grad_diff / max(grad_diff @ grad_diff, np.finfo(float).tiny)
        )
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while not (trial := objective(params + direction))[0] <= value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, improvement, (value, gradient) = (
            params + direction,
            value - trial[0],
            trial,
        )
        if improvement <= TOLERANCE * abs(value):
            break
    return params


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained values to increasing thresholds: the first is used as is, the rest as softplus increments."""
    return np.cumsum(
        np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])])
    )


def penalised_loss(
    params: np.ndarray,
    features: SparseRows,
    labels: np.ndarray,
    n_columns: int,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-penalised negative log-likelihood and its gradient. `params` holds weights, then raw thresholds."""
    weights = params[:n_columns]
    raw_thresholds = params[n_columns:]
    bounds = np.concatenate(
        [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
    )
    scores = features.times(weights)
    lower = bounds[labels]
    upper = bounds[labels + 1]
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        loss = (
            np.logaddexp(0, lower - scores)
            + np.logaddexp(0, scores - upper)
            - np.log(-np.expm1(lower - upper))
        )
        prob_below = sigmoid(lower - scores)
        prob_above = sigmoid(scores - upper)
        gap_term = 1 / np.expm1(upper - lower)
        threshold_grad = (
            np.bincount(labels, prob_below + gap_term)[1:]
            - np.bincount(labels, prob_above + gap_term)[:-1]
        )
        raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1.0], sigmoid(raw_thresholds[1:])]
        )
    weight_grad = (
        features.transposed_times(prob_above - prob_below, n_columns)
        + l2_penalty * weights
    )
    return loss.sum() + l2_penalty / 2 * weights @ weights, np.concatenate(
        [weight_grad, raw_threshold_grad]
    )


def fit_cumulative_link(
    features: SparseRows, labels: np.ndarray, n_columns: int, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood. `labels` are 0-based, and every level must occur."""
    initial_params = np.zeros(n_columns + labels.max())
    fitted_params = minimise(
        lambda params: penalised_loss(params, features, labels, n_columns, l2_penalty),
        initial_params,
    )
    return fitted_params[:n_columns], _to_ordered_thresholds(fitted_params[n_columns:])
