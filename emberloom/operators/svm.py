"""Soft-margin support vector machines (SVMs) on dense ``(features, target)`` rows with 0/1 targets.

The objective is half the sum of squared weights plus ``c`` times the total hinge loss. The bias is
not regularized.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.matrices import to_matrix, with_intercept
from emberloom.functions.vectors import centred_score, linear_score
from emberloom.operators.batches import map_features
from emberloom.operators.blocks import Blocks, labelled_blocks
from emberloom.operators.hinge import fit_hinge
from emberloom.operators.kernels import KernelMap, gaussian_similarities
from emberloom.operators.scaling import Scaling, apply_scaling, fit_scaling
from emberloom.operators.summaries import summarize
from emberloom.sources.parameters import (
    load_matrices,
    load_theta,
    create_parameter_table,
)

# Grid search values for both c and sigma, and the (c, sigma) pair preferred when breaking ties.
PARAM_GRID = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0)
PREFERRED_PARAMS = (1.0, 0.3)

# The landmark count doubles until the relative kernel approximation error is within this tolerance.
KERNEL_TOLERANCE = 0.05
_MIN_LANDMARKS = 256


class _DenseDesignMatrix:
    """A design matrix for a block of dense rows, with the interface :func:`fit_hinge` expects."""

    def __init__(self, features: np.ndarray) -> None:
        self.matrix = with_intercept(features)

    def scores(self, theta: np.ndarray) -> np.ndarray:
        return self.matrix @ theta

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        return weights @ self.matrix


def linear_svm_fit(df: DataFrame, width: int, c: float = 1.0) -> np.ndarray:
    """Fit a linear SVM and return its bias followed by its weights."""
    with labelled_blocks(df) as blocks:
        return fit_hinge(blocks, _DenseDesignMatrix, width, [c])[0]


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a 0/1 ``prediction`` column that is 1 where ``margin`` is non-negative."""
    return scored.withColumn("prediction", (F.col("margin") >= 0).cast("int"))


def linear_svm_predict(df: DataFrame, theta: np.ndarray) -> DataFrame:
    """Add the ``margin`` and ``prediction`` columns."""
    return with_prediction(df.withColumn("margin", linear_score("features", theta)))


def linear_svm_evaluate(df: DataFrame, theta: np.ndarray, c: float) -> DataFrame:
    """Return one ``(examples, objective, accuracy)`` row, or no rows for empty input."""
    hinge_loss = F.greatest(F.lit(0.0), 1 - (2 * F.col("target") - 1) * F.col("margin"))
    metrics = linear_svm_predict(df, theta).agg(
        F.count("*").alias("examples"),
        (float(theta[1:] @ theta[1:] / 2) + c * F.sum(hinge_loss)).alias("objective"),
        F.avg((F.col("prediction") == F.col("target")).cast("double")).alias(
            "accuracy"
        ),
    )
    return metrics.filter(F.col("examples") > 0)


@dataclass(frozen=True)
class ScaledSvmModel:
    """A linear SVM on standardized features, together with the scaling used in training."""

    theta: np.ndarray
    scaling: Scaling

    @classmethod
    def from_table(cls, parameters: DataFrame) -> Self:
        """Load a model from :meth:`to_table` output."""
        theta = load_theta(parameters, "machine")
        return cls(theta, Scaling.from_parameters(parameters, len(theta) - 1))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model and its scaling as a single parameter table."""
        weights = create_parameter_table(spark, {"machine": self.theta})
        return weights.union(self.scaling.to_parameters(spark))

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.scaling.mean)

    def margin(self, vector: str) -> Column:
        """Build the margin expression for a column of unscaled vectors."""
        return centred_score(
            vector, self.scaling.mean, self.theta * np.r_[1, self.scaling.factors]
        )


def scaled_svm_fit(df: DataFrame, c: float = 1.0) -> ScaledSvmModel:
    """Fit a linear SVM to non-empty ``df``, standardizing first to remove feature scale effects."""
    scaling = fit_scaling(df)
    theta = linear_svm_fit(apply_scaling(df, scaling), len(scaling.mean), c)
    return ScaledSvmModel(theta, scaling)


@dataclass(frozen=True)
class KernelSvmModel:
    """A kernel SVM: a bias plus a weighted sum of Gaussian kernels centred on support vectors."""

    support: np.ndarray
    coefficients: np.ndarray
    bias: float
    sigma: float

    @classmethod
    def from_table(cls, parameters: DataFrame, sigma: float | None = None) -> Self:
        """Load a stored model. ``sigma`` is required if the table does not contain it."""
        shapes = {"support": (None, None), "support_bias": (1, 1)}
        support, bias = load_matrices(parameters, shapes)
        if sigma is None:
            sigma = load_matrices(parameters, {"sigma": (1, 1)})[0].item()
        return cls(support[:, 1:], support[:, 0], bias.item(), sigma)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a parameter table, with each coefficient prepended to its support vector."""
        support = np.column_stack([self.coefficients, self.support])
        matrices = {"support": support, "support_bias": self.bias, "sigma": self.sigma}
        return create_parameter_table(spark, matrices)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Compute the margin of each row."""
        similarities = gaussian_similarities(features, self.support, self.sigma)
        return similarities @ self.coefficients + self.bias


def _select_kernel_map(
    blocks: Blocks, landmarks: np.ndarray, sigma: float
) -> tuple[KernelMap, float]:
    """Return a kernel map using as many landmarks as ``sigma`` needs, and its approximation error.

    The error is the mean relative error on the diagonal of the kernel matrix.
    """

    def sum_errors(kernel_map: KernelMap, features: np.ndarray, _: np.ndarray) -> tuple:
        return (len(features) - np.square(kernel_map(features)).sum(),)

    num_landmarks = _MIN_LANDMARKS
    while True:
        kernel_map = KernelMap.from_landmarks(landmarks[:num_landmarks], sigma)
        (error,) = blocks.mean(partial(sum_errors, kernel_map), 0.0)
        if error <= KERNEL_TOLERANCE or num_landmarks >= len(landmarks):
            return kernel_map, max(float(error), 0.0)
        num_landmarks *= 2


def _fit_kernel_models(
    blocks: Blocks, kernel_map: KernelMap, c_values: Sequence[float]
) -> list[KernelSvmModel]:
    landmarks = kernel_map.landmarks
    sigma = kernel_map.sigma
    projection = kernel_map.projection
    thetas = fit_hinge(
        blocks,
        lambda rows: _DenseDesignMatrix(kernel_map(rows)),
        projection.shape[1],
        c_values,
    )
    return [
        KernelSvmModel(landmarks, projection @ theta[1:], theta[0], sigma)
        for theta in thetas
    ]


def gaussian_svm_fit(
    df: DataFrame, landmarks: np.ndarray, c: float = 1.0, sigma: float = 0.1
) -> KernelSvmModel:
    """Fit a Gaussian-kernel SVM to all rows, using landmarks as support vectors as needed."""
    with labelled_blocks(df) as blocks:
        return _fit_kernel_models(
            blocks, _select_kernel_map(blocks, landmarks, sigma)[0], [c]
        )[0]


def gaussian_svm_predict(df: DataFrame, model: KernelSvmModel) -> DataFrame:
    """Replace ``features`` with ``margin`` and ``prediction``."""
    return with_prediction(
        map_features(df, lambda rows: [model.margins(rows)], "margin double")
    )


class GridSearchCandidate(NamedTuple):
    """The result for one ``(c, sigma)`` pair. ``val_error`` is ``None`` without validation rows.

    If ``kernel_error`` exceeds ``KERNEL_TOLERANCE``, more landmarks could reduce that error.
    """

    c: float
    sigma: float
    val_error: float | None
    machine: KernelSvmModel
    kernel_error: float = 0.0


def _error_rates(
    val_df: DataFrame, model_groups: list[list[KernelSvmModel]]
) -> list[float | None]:
    """Compute all error rates in one pass. Models in a group share support vectors and sigma."""

    def count_errors(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"])
        is_positive = batch["target"].to_numpy() == 1
        counts = [len(batch)]
        for group in model_groups:
            similarities = gaussian_similarities(
                features, group[0].support, group[0].sigma
            )
            margins = (
                similarities @ model.coefficients + model.bias for model in group
            )
            counts += [
                np.count_nonzero((margin >= 0) != is_positive) for margin in margins
            ]
        return np.array(counts)

    num_models = sum(map(len, model_groups))
    counts = summarize(
        val_df.select("features", "target"), count_errors, num_models
    ).get(None)
    return [None] * num_models if counts is None else (counts[1:] / counts[0]).tolist()


def svm_grid_search(
    train_df: DataFrame,
    val_df: DataFrame,
    landmarks: np.ndarray,
    c_values: Sequence[float] = PARAM_GRID,
    sigmas: Sequence[float] = PARAM_GRID,
) -> list[GridSearchCandidate]:
    """Fit and validate a Gaussian-kernel SVM for every combination of ``c`` and sigma.

    The sigma values run as concurrent Spark jobs over the same cached training data. For each
    sigma, all values of ``c`` share the data passes and the kernel features.
    """
    with labelled_blocks(train_df) as blocks, ThreadPoolExecutor(len(sigmas)) as pool:

        def fit_candidates(sigma: float) -> list[GridSearchCandidate]:
            kernel_map, kernel_error = _select_kernel_map(blocks, landmarks, sigma)
            models = zip(c_values, _fit_kernel_models(blocks, kernel_map, c_values))
            return [
                GridSearchCandidate(c, sigma, None, model, kernel_error)
                for c, model in models
            ]

        with_session = inheritable_thread_target(train_df.sparkSession)
        futures = [pool.submit(with_session(fit_candidates), sigma) for sigma in sigmas]
        groups = [future.result() for future in futures]
    errors = iter(
        _error_rates(val_df, [[result.machine for result in group] for group in groups])
    )
    return [
        result._replace(val_error=next(errors)) for group in groups for result in group
    ]


def select_best_candidate(
    candidates: Sequence[GridSearchCandidate],
) -> GridSearchCandidate:
    """Return the candidate with the lowest validation error.

    Ties are broken by ``PREFERRED_PARAMS``, then by the smallest ``c`` and sigma.
    """

    def sort_key(cand: GridSearchCandidate) -> tuple:
        return (
            cand.val_error or 0,
            (cand.c, cand.sigma) != PREFERRED_PARAMS,
            cand.c,
            cand.sigma,
        )

    return min(candidates, key=sort_key)
