"""Limited-memory BFGS (L-BFGS) optimizer for fitting small models to bounded samples."""

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective,
    params: np.ndarray,
    tolerance: float = 1e-7,
    max_steps: int = 2000,
) -> np.ndarray:
    """Minimize ``objective``, which returns its value and gradient, starting from ``params``."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(params + step)
        while not new_value <= value + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
            new_value, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        if value - new_value <= tolerance * max(abs(value), 1):
            return params + step
        params = params + step
        value = new_value
        gradient = new_gradient
    log.warning("the fit was still improving after %d steps", max_steps)
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
