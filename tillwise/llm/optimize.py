"""L-BFGS optimizer for smooth convex losses, used to fit small models on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MEMORY = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize the loss from zero weights until relative improvement is at most ``tolerance``."""
    weights = np.zeros(n_weights)
    loss, gradient = loss_and_gradient(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_MEMORY)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            new_loss, new_gradient = loss_and_gradient(weights + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        weights += step
        if loss - new_loss <= tolerance * loss:
            break
        history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
