"""L-BFGS (Nocedal and Wright, 2006) for custom Spark-aggregated losses unsupported by MLlib."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

TOLERANCE = 1e-6

_REMEMBERED_STEPS = 10
_REMEMBERED_LOSSES = 20
_MAX_TRIALS = 10
# Sufficient decrease (c1) and curvature (c2) constants of the strong Wolfe conditions.
_DECREASE, _FLATTENING = 1e-4, 0.9


class _LineSearchPoint(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(loss_fn: LossFunction, weights: np.ndarray, steps: int) -> np.ndarray:
    """Optimise ``weights`` for ``steps`` iterations or until convergence.

    ``loss_fn`` must return both the loss and its gradient.
    """
    loss, gradient = loss_fn(weights)
    history = deque(maxlen=_REMEMBERED_STEPS)
    losses = deque(maxlen=_REMEMBERED_LOSSES)
    min_improvement = TOLERANCE * loss
    while steps and np.linalg.norm(gradient) > max(TOLERANCE * loss, 1e-8):
        direction = _search_direction(gradient, history)
        step_length = 1.0 if losses else 1 / np.linalg.norm(direction)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        accepted = _line_search(loss_fn, weights, direction, start, step_length)
        if accepted is None:
            if not history:
                break
            history.clear()
            continue
        history.append((accepted.length * direction, accepted.gradient - gradient))
        weights = weights + history[-1][0]
        loss = accepted.loss
        gradient = accepted.gradient
        losses.append(loss)
        steps -= 1
        if len(losses) == _REMEMBERED_LOSSES and losses[0] - loss <= min_improvement:
            break
    return weights


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over past steps and gradient deltas."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _line_search(
    loss_fn: LossFunction,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_length: float,
) -> _LineSearchPoint | None:
    """Bracket a minimum, then zoom in on a strong Wolfe step. Return None if the search fails."""
    best = start
    bracket_end = None
    trials_left = _MAX_TRIALS
    while trials_left:
        loss, gradient = loss_fn(weights + step_length * direction)
        trial = _LineSearchPoint(step_length, loss, gradient @ direction, gradient)
        was_unbracketed = bracket_end is None
        if (
            not loss <= start.loss + _DECREASE * step_length * start.slope
            or loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _FLATTENING * abs(start.slope):
            return trial
        else:
            if (
                trial.slope
                * (1 if was_unbracketed else bracket_end.length - best.length)
                >= 0
            ):
                bracket_end = best
            best = trial
        trials_left = (
            _MAX_TRIALS if was_unbracketed and bracket_end else trials_left - 1
        )
        step_length = (
            _cubic_interpolate(best, bracket_end) if bracket_end else 1.5 * step_length
        )
    return None


def _cubic_interpolate(*endpoints: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic through two points, clipped to the bracket's inner 80%."""
    left, right = sorted(endpoints, key=lambda point: point.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    fraction_from_right = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * np.clip(
        np.nan_to_num(fraction_from_right, nan=0.5), 0.1, 0.9
    )
