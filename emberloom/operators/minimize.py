"""Optimizers for training loops in which every cost evaluation scans a table.

Scans dominate the runtime, so the optimizers do extra work on the parameters to need fewer of them.
"""

import logging
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from emberloom.errors import ConvergenceError
from emberloom.functions.matrices import small_product
from emberloom.functions.symmetric import solve_semidefinite

logger = logging.getLogger(__name__)

_SUFFICIENT_DECREASE = 1e-4
_STEP_LENGTHS = 0.3 ** np.arange(16)
_LBFGS_HISTORY_SIZE = 30
_PATIENCE = 5
_GRADIENT_TOLERANCE = 1e-7
_NEGLIGIBLE_IMPROVEMENT = 1e-12
# A fit that cannot continue raises an error if its next step's expected improvement exceeds this.
_SIGNIFICANT_IMPROVEMENT = 1e-8

Objective = Callable[[np.ndarray], tuple]
Preconditioner = Callable[[np.ndarray], np.ndarray]


def has_converged(
    costs: Sequence[float], tolerance: float, patience: int = _PATIENCE
) -> bool:
    """Check if the mean relative cost decrease over ``patience`` steps is at most ``tolerance``."""
    if len(costs) <= patience:
        return False
    return costs[-patience - 1] - costs[-1] <= patience * tolerance * abs(costs[-1])


def conjugate_gradients(
    multiply: Callable[[np.ndarray], np.ndarray],
    precondition: Preconditioner,
    target: np.ndarray,
    tolerance: float = 0.2,
) -> np.ndarray:
    """Solve the positive definite system ``multiply(x) = target`` to a relative residual."""
    solution, residual = np.zeros_like(target), target
    direction = precondition(residual)
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > tolerance**2 * initial_norm_sq:
        product = multiply(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        prev_norm_sq = norm_sq
        norm_sq = residual @ preconditioned
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return solution


def _backtracking_line_search(
    objective: Objective,
    theta: np.ndarray,
    direction: np.ndarray,
    cost: float,
    slope: float,
) -> tuple[np.ndarray, tuple] | None:
    """Shrink the step until it meets the Armijo condition; return ``None`` if it never does."""
    for step_size in _STEP_LENGTHS:
        new_theta = theta - step_size * direction
        evaluation = objective(new_theta)
        if evaluation[0] < cost - _SUFFICIENT_DECREASE * step_size * slope:
            return new_theta, evaluation
    return None


def newton(
    objective: Objective, theta: np.ndarray, max_iter: int
) -> tuple[np.ndarray, float]:
    """Minimize a convex, positive ``objective(theta) -> (cost, gradient, hessian, grad_scale)``.

    ``grad_scale`` sums the absolute values of the gradient's terms. At the minimum those terms
    cancel, so convergence is tested relative to this scale. That avoids stopping early when an
    extreme outlier makes every step tiny. Returns the parameters and their cost, or raises
    ``ConvergenceError`` if they are not optimal.
    """
    cost, gradient, hessian, grad_scale = objective(theta)
    for _ in range(max_iter):
        direction = solve_semidefinite(hessian, gradient)
        if cost < _NEGLIGIBLE_IMPROVEMENT or np.all(
            abs(gradient) <= _GRADIENT_TOLERANCE * grad_scale
        ):
            return theta - direction, cost
        slope = gradient @ direction
        if slope < _NEGLIGIBLE_IMPROVEMENT:
            step = theta - direction, objective(theta - direction)
        elif not (
            step := _backtracking_line_search(objective, theta, direction, cost, slope)
        ):
            break
        theta, (cost, gradient, hessian, grad_scale) = step
    if gradient @ solve_semidefinite(hessian, gradient) > _SIGNIFICANT_IMPROVEMENT:
        raise ConvergenceError(
            f"Newton's method has not settled at a cost of {cost:.6g}."
        )
    return theta, cost


class _CurvaturePair(NamedTuple):
    """An L-BFGS history entry: the parameter delta, the gradient delta and their dot product."""

    move: np.ndarray
    change: np.ndarray
    curvature: float


def _apply_inverse_hessian(
    gradient: np.ndarray,
    history: Sequence[_CurvaturePair],
    precondition: Preconditioner,
) -> np.ndarray:
    """Apply the approximate inverse Hessian using the two-loop recursion (Nocedal, 1980)."""
    if not history:
        direction = precondition(gradient)
        return direction / max(1.0, np.sqrt(small_product(gradient, direction)))
    alphas = []
    for theta_delta, grad_delta, curvature in reversed(history):
        alphas.append(small_product(theta_delta, gradient) / curvature)
        gradient = gradient - alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction = (
        precondition(gradient)
        * curvature
        / small_product(grad_delta, precondition(grad_delta))
    )
    for theta_delta, grad_delta, curvature in history:
        direction += theta_delta * (
            alphas.pop() - small_product(grad_delta, direction) / curvature
        )
    return direction


def quasi_newton(
    objective: Objective, theta: np.ndarray, precondition: Preconditioner, max_iter: int
) -> tuple[np.ndarray, list[float]]:
    """Minimize ``objective(theta) -> (cost, gradient)`` with preconditioned L-BFGS.

    Returns the parameters and the cost after each iteration. Stops before ``max_iter`` only at a
    minimum, and raises ``ConvergenceError`` if the line search fails anywhere else.
    """
    cost, gradient = objective(theta)
    costs = []
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while len(costs) < max_iter:
        direction = _apply_inverse_hessian(gradient, history, precondition)
        slope = small_product(gradient, direction)
        if slope <= _NEGLIGIBLE_IMPROVEMENT * cost / 100:
            break
        if not (
            step := _backtracking_line_search(objective, theta, direction, cost, slope)
        ):
            if slope > _SIGNIFICANT_IMPROVEMENT:
                raise ConvergenceError(f"No step lowers the cost of {cost:.6g}.")
            break
        new_theta, (cost, new_gradient) = step
        theta_delta = new_theta - theta
        grad_delta = new_gradient - gradient
        if (curvature := small_product(theta_delta, grad_delta)) > 0:
            history.append(_CurvaturePair(theta_delta, grad_delta, curvature))
        theta, gradient = new_theta, new_gradient
        costs.append(cost)
        logger.info("iteration %d: cost %.6g", len(costs), cost)
    return theta, costs
