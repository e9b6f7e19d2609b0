"""L-BFGS optimiser for fitting the conditional random fields on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 12
_TOLERANCE = 1e-6
_MIN_STEP_SIZE = 1e-4


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iterations: int,
) -> np.ndarray:
    """Run L-BFGS from the zero vector with a backtracking line search.

    ``objective`` must return the loss and its gradient.
    """
    params = np.zeros(n_params)
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        direction = _compute_search_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return params
        step = step_size * direction
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        params = params + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= _TOLERANCE * max(abs(loss), 1):
            break
    return params


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
