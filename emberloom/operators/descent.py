"""Full-batch gradient descent for least squares, computed from a single pass over the data.

Along each eigenvector of the Hessian, a step scales the gradient by a constant factor. Every
iterate therefore has a closed form, and the number of passes does not depend on the step count.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from emberloom.operators.regression import LeastSquaresSummary
from emberloom.sources.tables import create_df_from_arrays

_STEPS_PER_BATCH = 10_000


class DivergenceError(ArithmeticError):
    """Raised when the gradient descent cost becomes infinite or NaN."""


@dataclass(frozen=True)
class DescentResult:
    """The final parameters and the cost after each step."""

    theta: np.ndarray
    costs: np.ndarray

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the cost history as ``(step, cost)`` rows, starting at step 1."""
        steps = np.arange(1, len(self.costs) + 1)
        return create_df_from_arrays(spark, "step int, cost double", steps, self.costs)


def _run_steps(
    summary: LeastSquaresSummary, initial_theta: np.ndarray, alpha: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parameters and cost after each step from ``initial_theta``."""
    design = summary.design
    eigenvalues, eigenvectors = np.linalg.eigh(design.T @ design / summary.count)
    gradient = (design @ initial_theta - summary.response) @ design / summary.count
    with np.errstate(over="ignore", invalid="ignore"):
        decay = (1 - alpha * eigenvalues) ** np.arange(steps)[:, None]
        thetas = (
            initial_theta
            - alpha
            * (np.cumsum(decay, axis=0) * (gradient @ eigenvectors))
            @ eigenvectors.T
        )
        return thetas, summary.cost(thetas)


def gradient_descent(
    summary: LeastSquaresSummary,
    alpha: float,
    steps: int,
    initial_theta: np.ndarray | None = None,
) -> DescentResult:
    """Run a fixed number of steps with learning rate ``alpha``, starting from zeros by default."""
    initial_theta = (
        np.zeros(summary.design.shape[1]) if initial_theta is None else initial_theta
    )
    thetas, costs = _run_steps(summary, initial_theta, alpha, steps)
    return DescentResult(thetas[-1], costs)


def gradient_descent_until_converged(
    summary: LeastSquaresSummary,
    alpha: float,
    tolerance: float = 1e-4,
    max_steps: int = 1_000_000,
) -> DescentResult:
    """Run from zeros until the costs of two consecutive steps differ by at most ``tolerance``."""
    theta = np.zeros(summary.design.shape[1])
    history = []
    for offset in range(0, max_steps, _STEPS_PER_BATCH):
        thetas, costs = _run_steps(
            summary, theta, alpha, min(_STEPS_PER_BATCH, max_steps - offset)
        )
        with np.errstate(invalid="ignore"):
            cost_deltas = np.diff(costs, prepend=history[-1][-1] if history else np.inf)
        stop_indices = np.flatnonzero(
            (abs(cost_deltas) <= tolerance) | ~np.isfinite(costs)
        )
        last = stop_indices[0] if len(stop_indices) else len(costs) - 1
        if not np.isfinite(costs[last]):
            raise DivergenceError(
                f"The cost is not finite after {offset + last + 1} steps; "
                f"lower the learning rate {alpha} or scale the features."
            )
        theta = thetas[last]
        history.append(costs[: last + 1])
        if len(stop_indices):
            break
    return DescentResult(theta, np.concatenate(history))
