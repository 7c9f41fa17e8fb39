"""Linear and ridge regression on ``(features, target)`` rows.

A single pass reduces a table to the triangular factor R of its matrix [1, features, target], using
a tall-and-skinny QR decomposition (Demmel et al., 2012). Costs, gradients and fits can be computed
from R without another pass. This avoids the normal equations, which lose half the precision.

The first element of ``theta`` is the intercept, which is not regularized. The cost is half the mean
squared error, and the L2 penalty is ``lam / 2m`` times the sum of squared weights.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.functions.matrices import to_matrix, with_intercept, without_bias
from emberloom.functions.vectors import constant, elementwise, linear_score
from emberloom.operators.scaling import Scaling
from emberloom.operators.summaries import summarize

_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LeastSquaresSummary:
    """Mergeable sufficient statistics for least squares."""

    count: int
    triangle: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> Self:
        """Summarize one batch of rows."""
        features = to_matrix(batch["features"])
        rows = np.column_stack([with_intercept(features), batch["target"].to_numpy()])
        return cls(
            len(rows),
            np.linalg.qr(rows, "r"),
            features.min(axis=0),
            features.max(axis=0),
        )

    def __add__(self, other: Self) -> Self:
        return type(self)(
            self.count + other.count,
            np.linalg.qr(np.vstack([self.triangle, other.triangle]), "r"),
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    @property
    def design(self) -> np.ndarray:
        """The reduced design matrix, which has the same Gram matrix as [1, features]."""
        return self.triangle[:, :-1]

    @property
    def response(self) -> np.ndarray:
        """The response vector corresponding to :attr:`design`."""
        return self.triangle[:, -1]

    def cost(self, theta: np.ndarray) -> np.ndarray:
        """Compute the unregularized cost of a parameter vector or of each row of a matrix."""
        return np.square(theta @ self.design.T - self.response).sum(axis=-1) / (
            2 * self.count
        )

    def cost_column(self, theta_col: str) -> Column:
        """Build an expression that computes :meth:`cost` for a column of parameter vectors."""
        residuals = (
            linear_score(theta_col, [-row[-1], *row[:-1]]) for row in self.triangle
        )
        return sum(F.pow(residual, 2) for residual in residuals) / (2 * self.count)

    def scaling(self) -> Scaling:
        """Return the mean and sample standard deviation of each feature."""
        features = self.triangle[:, 1:-1]
        std = np.linalg.norm(features[1:], axis=0) / np.sqrt(max(self.count - 1, 1))
        mean = features[0] / self.triangle[0, 0]
        return Scaling(mean, np.where(self.lowest == self.highest, 0.0, std))

    def scaled(self, scaling: Scaling) -> Self:
        """Return the equivalent summary for standardized features."""
        r_factor = self.triangle.copy()
        centred = r_factor[:, 1:-1] - np.outer(r_factor[:, 0], scaling.mean)
        r_factor[:, 1:-1] = centred * scaling.factors
        return type(self)(
            self.count,
            r_factor,
            scaling.apply(self.lowest),
            scaling.apply(self.highest),
        )

    def fit(self, lam: float = 0.0) -> np.ndarray:
        """Minimize the regularized cost, returning the minimum-norm solution if not unique."""
        num_params = self.design.shape[1]
        design = np.vstack([self.design, np.sqrt(lam) * np.eye(num_params)[1:]])
        response = np.concatenate([self.response, np.zeros(num_params - 1)])
        # Normalize the columns so that the numerical rank does not depend on feature scale.
        norms = np.linalg.norm(design, axis=0)
        norms[norms == 0] = 1.0
        u, singular_values, vt = np.linalg.svd(design / norms)
        rank = np.count_nonzero(singular_values > singular_values[0] * _RANK_TOLERANCE)
        theta = (response @ u[:, :rank] / singular_values[:rank]) @ vt[:rank] / norms
        null_basis, _ = np.linalg.qr((vt[rank:] / norms).T)
        return theta - null_basis @ (theta @ null_basis)


def least_squares_by(
    df: DataFrame, width: int, by: str | None
) -> dict[object, LeastSquaresSummary]:
    """Summarize each group of a low-cardinality column, such as the dataset split, in one pass."""
    columns = ["features", "target", by] if by else ["features", "target"]
    return summarize(
        df.select(columns), LeastSquaresSummary.of_batch, (width + 2) ** 2, by
    )


def least_squares(df: DataFrame, width: int) -> LeastSquaresSummary | None:
    """Summarize a DataFrame with ``width`` features, or return ``None`` if it is empty."""
    return least_squares_by(df, width, None).get(None)


def linear_predict(df: DataFrame, theta: np.ndarray) -> DataFrame:
    """Add the linear model's ``prediction`` column."""
    return df.withColumn("prediction", linear_score("features", theta))


def penalized_gradient(losses: DataFrame, theta: np.ndarray, lam: float) -> DataFrame:
    """Compute the L2-regularized cost and gradient of any model with a linear score.

    ``losses`` must contain ``features``, ``loss`` and ``error``, the derivative of the loss with
    respect to the score. Returns one ``(examples, plain_cost, cost, gradient)`` row, or no rows for
    empty input.
    """
    weight_gradient = elementwise("avg(error * features[{0}])", len(theta) - 1)
    means = losses.agg(
        F.count("*").alias("examples"),
        F.avg("loss").alias("plain_cost"),
        F.array_prepend(weight_gradient, F.avg("error")).alias("gradient"),
    )
    weights = without_bias(theta)
    num_examples = F.col("examples")
    return means.filter(num_examples > 0).select(
        "examples",
        "plain_cost",
        (F.col("plain_cost") + float(lam * weights @ weights / 2) / num_examples).alias(
            "cost"
        ),
        F.zip_with(
            "gradient",
            constant(lam * weights),
            lambda grad, penalty: grad + penalty / num_examples,
        ).alias("gradient"),
    )


def ridge_gradient(df: DataFrame, theta: np.ndarray, lam: float = 0.0) -> DataFrame:
    """Return one ``(examples, plain_cost, cost, gradient)`` row for squared error at ``theta``."""
    errors = df.withColumn("error", linear_score("features", theta) - F.col("target"))
    return penalized_gradient(
        errors.withColumn("loss", F.pow("error", 2) / 2), theta, lam
    )


def cost_surface(
    summary: LeastSquaresSummary, grid: DataFrame, *param_cols: str
) -> DataFrame:
    """Add the ``cost`` of each grid row, using ``param_cols`` as the elements of ``theta``."""
    thetas = grid.withColumn("_theta", F.array(*param_cols))
    return thetas.withColumn("cost", summary.cost_column("_theta")).drop("_theta")
