"""SVM solver that minimizes ``||w||^2 / 2 + c * sum(hinge loss)`` in about ten steps.

The hinge loss uses hyperbolic smoothing that decays as the fit converges, and every step is a
primal-dual Newton step (Chan, Golub and Mulet, 1999). That method needs a dual variable per row.
Tasks recompute it from the last few iterates, so no pass writes anything. A fit stops when its
duality gap is small; failing to converge raises an error.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np

from emberloom.errors import ConvergenceError
from emberloom.functions.matrices import without_bias
from emberloom.functions.symmetric import solve_definite
from emberloom.operators.blocks import Blocks
from emberloom.operators.minimize import conjugate_gradients

_INITIAL_SMOOTHING = 0.5
_SMOOTHING_DECAY = 0.4
_CONVERGENCE_FACTOR = 10
_DUAL_MARGIN = 0.1
_BIAS_RIDGE = 1e-12
# Replaying the last few steps recovers the dual variables, except in fits that exceed the typical
# step count.
_REPLAYED_STEPS = 4
_TYPICAL_STEPS = 10


class DesignMatrix(Protocol):
    """The rows of a block as a dense or sparse matrix X, whose column 0 is all ones."""

    def scores(self, theta: np.ndarray) -> np.ndarray:
        """Return ``X @ theta``."""

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X.T @ weights``."""


@dataclass
class _FitState:
    """A model's recent iterates, their smoothing values (``bends``), and its best parameters."""

    c: float
    thetas: list[np.ndarray]
    bends: list[float]
    steps: int = 0
    least_objective: float = np.inf
    best: np.ndarray | None = None

    def measure(
        self, design: DesignMatrix, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's ``[loss, duality gap, -loss gradient]`` and per-row Hessian weights."""
        signs = 2.0 * targets - 1
        slacks = (1 - signs * design.scores(theta) for theta in self.thetas)
        history = list(zip(slacks, self.bends))
        dual = np.zeros(len(signs))
        for (slack, smoothing), (next_slack, _) in pairwise(history):
            smooth_abs = np.hypot(slack, smoothing)
            next_dual = (
                slack + (1 - dual * slack / smooth_abs) * (next_slack - slack)
            ) / smooth_abs
            dual = np.clip(
                next_dual, _DUAL_MARGIN * (1 + dual) - 1, 1 - _DUAL_MARGIN * (1 - dual)
            )
        slack, smoothing = history[-1]
        smooth_abs = np.hypot(slack, smoothing)
        losses = np.maximum(slack, 0)
        slopes = (1 + slack / smooth_abs) / 2
        negative_gradient = design.weighted_sum(signs * slopes)
        sums = np.r_[losses.sum(), np.sum(losses - slopes * slack), negative_gradient]
        return self.c * sums, self.c * (1 - dual * slack / smooth_abs) / (
            2 * smooth_abs
        )

    def advance(
        self, sums: np.ndarray, solve: Callable[[np.ndarray], np.ndarray]
    ) -> float:
        """Take a Newton step from a pass's sums; return the relative suboptimality before it."""
        theta, smoothing = self.thetas[-1], self.bends[-1]
        (loss, gap), weights = sums[:2], without_bias(theta)
        gradient = weights - sums[2:]
        objective = weights @ weights / 2 + loss
        if objective < self.least_objective:
            self.least_objective, self.best = objective, theta
        step = solve(gradient)
        next_smoothing = (
            smoothing * _SMOOTHING_DECAY
            if gradient @ step < _CONVERGENCE_FACTOR * gap
            else smoothing
        )
        window = slice(-_REPLAYED_STEPS if self.steps < _TYPICAL_STEPS else 0, None)
        self.thetas, self.bends = [*self.thetas[window], theta - step], [
            *self.bends[window],
            next_smoothing,
        ]
        self.steps += 1
        return (gradient @ step + gap) / objective if objective else 0.0


NewtonSteps = Callable[
    [Blocks, Callable[..., DesignMatrix], list[_FitState]], list[float]
]


def _penalty_curvature(size: int) -> np.ndarray:
    return without_bias(np.ones(size)) + _BIAS_RIDGE


def dense_steps(
    blocks: Blocks, design_of: Callable[..., DesignMatrix], fits: list[_FitState]
) -> list[float]:
    """Advance all fits in one pass, building full Hessians from a narrow design ``matrix``."""
    size = len(fits[0].thetas[0])

    def aggregate_partition(task_blocks: Iterator[tuple]) -> Iterator[tuple]:
        totals = np.zeros((len(fits), 2 + size))
        hessians = np.zeros((len(fits), size, size))
        for features, targets in task_blocks:
            design = design_of(features)
            for fit, total, hessian in zip(fits, totals, hessians):
                sums, hessian_weights = fit.measure(design, targets)
                weighted = design.matrix * np.sqrt(hessian_weights)[:, None]
                total += sums
                hessian += weighted.T @ weighted
        # The Hessian is symmetric, so send only its lower triangle.
        yield totals, np.hstack([hessians[:, row, : row + 1] for row in range(size)])

    def solve(lower_triangle: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        hessian = np.diag(_penalty_curvature(size))
        hessian[np.tri(size, dtype=bool)] += lower_triangle
        return solve_definite(hessian, gradient)

    zeros = (
        np.zeros((len(fits), length)) for length in (2 + size, size * (size + 1) // 2)
    )
    return [
        fit.advance(sums, functools.partial(solve, lower_triangle))
        for fit, sums, lower_triangle in zip(
            fits, *blocks.total_by_task(aggregate_partition, *zeros)
        )
    ]


def sparse_steps(
    blocks: Blocks, design_of: Callable[..., DesignMatrix], fits: list[_FitState]
) -> list[float]:
    """Advance one fit on binary features by conjugate gradients; each pass sends only a vector."""
    (fit,) = fits
    penalty = _penalty_curvature(len(fit.thetas[0]))

    def compute_sums_and_diagonal(features: object, targets: np.ndarray) -> tuple:
        sums, hessian_weights = fit.measure(design := design_of(features), targets)
        return sums, design.weighted_sum(hessian_weights)

    def apply_block_hessian(
        direction: np.ndarray, features: object, targets: np.ndarray
    ) -> tuple:
        _, hessian_weights = fit.measure(design := design_of(features), targets)
        return (design.weighted_sum(hessian_weights * design.scores(direction)),)

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        return blocks.total(
            functools.partial(apply_block_hessian, direction), penalty * direction
        )[0]

    sums, diagonal = blocks.total(
        compute_sums_and_diagonal, np.zeros(2 + len(penalty)), 0 * penalty
    )
    feature_means = without_bias(diagonal / diagonal[0])
    scales = 1 / (penalty + diagonal * (1 - feature_means))

    def precondition(gradient: np.ndarray) -> np.ndarray:
        """Normalize for feature frequency and decorrelate the features from the bias."""
        direction = (gradient - gradient[0] * feature_means) * scales
        direction[0] -= direction @ feature_means
        return direction

    return [
        fit.advance(
            sums, functools.partial(conjugate_gradients, apply_hessian, precondition)
        )
    ]


def fit_hinge(
    blocks: Blocks,
    design_of: Callable[..., DesignMatrix],
    num_features: int,
    c_values: Sequence[float],
    step_fn: NewtonSteps = dense_steps,
    tolerance: float = 1e-3,
    max_iter: int = 300,
) -> list[np.ndarray]:
    """Fit a bias and ``num_features`` weights per ``c`` on ``(features, 0/1 targets)`` blocks.

    All models share the passes. Each stops within a relative ``tolerance`` of its minimum.
    """
    size = num_features + 1
    (num_positives,) = blocks.total(lambda _, targets: (targets.sum(),), 0)
    if num_positives in (0, blocks.rows):
        return [np.eye(1, size)[0] * (1 if num_positives else -1) for _ in c_values]
    fits = active = [
        _FitState(c, [np.zeros(size)], [_INITIAL_SMOOTHING]) for c in c_values
    ]
    for _ in range(max_iter):
        relative_gaps = step_fn(blocks, design_of, active)
        active = [fit for fit, gap in zip(active, relative_gaps) if gap > tolerance]
        if not active:
            return [fit.best for fit in fits]
    raise ConvergenceError(
        f"{len(active)} machines have not settled after {max_iter} steps."
    )
