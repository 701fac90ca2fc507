"""Cumulative-link (proportional odds) regression: P(grade >= k) = sigmoid(weights . features - threshold k)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 300
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-7


@dataclass(frozen=True)
class OrdinalDataset:
    """A sparse feature matrix in COO format with one rank per row. Ranks must start at 0 and have no gaps."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    ranks: np.ndarray
    n_columns: int


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def fit_cumulative_link(
    dataset: OrdinalDataset, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ascending thresholds by maximum likelihood, with an L2 ``penalty`` on the weights."""
    cumulative_probs = np.cumsum(np.bincount(dataset.ranks))[:-1] / len(dataset.ranks)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(dataset.n_columns), thresholds[:1], np.log(np.diff(thresholds))]
    )
    fitted_params = _minimize_lbfgs(
        lambda params: loss_and_gradient(params, dataset, penalty), initial_params
    )
    return fitted_params[: dataset.n_columns], _thresholds(
        fitted_params[dataset.n_columns :]
    )


def loss_and_gradient(
    params: np.ndarray, dataset: OrdinalDataset, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized negative log-likelihood and its gradient.

    ``params`` holds the weights, the first threshold and the log of each gap between thresholds. This
    parameterization keeps the thresholds ordered.
    """
    weights = params[: dataset.n_columns]
    threshold_params = params[dataset.n_columns :]
    ranks = dataset.ranks
    max_rank = len(threshold_params)
    scores = np.bincount(
        dataset.rows, weights[dataset.columns] * dataset.values, len(ranks)
    )
    edges = np.concatenate([[-np.inf], _thresholds(threshold_params), [np.inf]])
    z_lower = scores - edges[ranks]
    z_upper = edges[ranks + 1] - scores
    widths = np.diff(edges)

    # P(rank) = sigmoid(z_lower) * sigmoid(z_upper) * (1 - exp(-width)) is numerically stable far from the thresholds.
    counts = np.bincount(ranks, minlength=max_rank + 1)
    loss = (
        np.logaddexp(0, -z_lower).sum()
        + np.logaddexp(0, -z_upper).sum()
        - counts @ np.log(-np.expm1(-widths))
    )
    p_below = sigmoid(-z_lower)
    p_above = sigmoid(-z_upper)
    grad_weights = np.bincount(
        dataset.columns,
        (p_above - p_below)[dataset.rows] * dataset.values,
        len(weights),
    )
    grad_widths = counts * np.exp(-widths) / np.expm1(-widths)
    grad_thresholds = (
        np.bincount(ranks, p_below, max_rank + 1)[1:]
        - np.bincount(ranks, p_above, max_rank + 1)[:-1]
    )
    grad_thresholds += grad_widths[:-1] - grad_widths[1:]
    grad_spacing = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        [[1.0], np.exp(threshold_params[1:])]
    )
    return loss + penalty / 2 * weights @ weights, np.concatenate(
        [grad_weights + penalty * weights, grad_spacing]
    )


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1.0, np.abs(step).max())
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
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
