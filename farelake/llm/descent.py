"""Gradient descent for the small models that are fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise_with_adam(
    initial_params: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    steps: int,
    rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping the parameters at `lower_bound`."""
    params = initial_params
    m = np.zeros_like(initial_params)
    v = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        m = 0.9 * m + 0.1 * grad
        v = 0.99 * v + 0.01 * grad**2
        update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        params = np.maximum(
            params - rate * (1 - step / (steps + 1)) * update, lower_bound
        )
    return params


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
