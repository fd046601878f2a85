"""Cumulative-link ordinal regression on sparse features.

Based on McCullagh, "Regression models for ordinal data" (1980). A single weight vector scores each
example, and increasing thresholds divide the score range into grades:

    P(grade > k) = sigmoid(score - threshold[k])

All thresholds share the same weights, so these probabilities are always monotonic in k.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    """A fitted model with ascending `grades` and a threshold between each adjacent pair."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each example."""
        prob_above = _sigmoid(
            features.times(self.weights)[:, None] - _pad_thresholds(self.thresholds)
        )
        return prob_above[:, :-1] - prob_above[:, 1:]


def fit_ordinal(features: SparseRows, labels: np.ndarray, ridge: float) -> OrdinalModel:
    """Fit by maximum log-likelihood, with an L2 penalty of `ridge` / 2 times the squared weights.

    If `labels` has one distinct grade, the model always predicts it; if empty, it predicts 0.
    """
    grades, ranks, counts = np.unique(labels, return_inverse=True, return_counts=True)
    n_weights = features.shape[1]
    if len(grades) < 2:
        return OrdinalModel(np.zeros(n_weights), np.empty(0), np.append(grades, 0)[:1])

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights, then the first threshold and gaps. Log-scale gaps enforce order."""
        return params[:n_weights], np.append(
            params[n_weights], np.exp(params[n_weights + 1 :])
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack_params(params)
        scores = features.times(weights)
        bounds = _pad_thresholds(np.cumsum(increments))
        logit_below = bounds[ranks] - scores
        logit_above = scores - bounds[ranks + 1]
        # P(grade) = sigmoid(-logit_below) * sigmoid(-logit_above) * (1 - exp(-threshold gap)).
        loss = np.logaddexp(0, logit_below).sum() + np.logaddexp(0, logit_above).sum()
        loss += ridge / 2 * weights @ weights - counts[1:-1] @ np.log(
            -np.expm1(-increments[1:])
        )
        prob_below = _sigmoid(logit_below)
        prob_above = _sigmoid(logit_above)
        threshold_grad = (
            np.bincount(ranks, prob_below)[1:] - np.bincount(ranks, prob_above)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        increment_grad[1:] += (
            counts[1:-1] * np.exp(-increments[1:]) / np.expm1(-increments[1:])
        )
        increment_grad[1:] *= increments[1:]
        return loss, np.append(
            features.transposed().times(prob_above - prob_below) + ridge * weights,
            increment_grad,
        )

    cumulative_counts = np.cumsum(counts)[:-1]
    prior_logits = np.log(cumulative_counts / (len(labels) - cumulative_counts))
    initial_params = np.concatenate(
        [np.zeros(n_weights), prior_logits[:1], np.log(np.diff(prior_logits))]
    )
    weights, increments = unpack_params(
        _minimise_lbfgs(loss_and_gradient, initial_params)
    )
    return OrdinalModel(weights, np.cumsum(increments), grades)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int = 300
) -> np.ndarray:
    """Minimise `objective` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1.0, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        loss_decrease = loss - trial[0]
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
        if loss_decrease <= 1e-8 * loss:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
