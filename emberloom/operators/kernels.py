"""Kernel similarities between points and a bounded set of landmarks."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.matrices import squared_distances
from emberloom.functions.vectors import constant, dot, squared_distance
from emberloom.operators.batches import map_features
from emberloom.sources.parameters import load_matrices, create_parameter_table

MAX_LANDMARKS = 4096
_MIN_EIGENVALUE = 1e-10

# Products of smaller similarities would be subnormal floats, which CPUs handle very slowly.
_MIN_EXPONENT = -200

Kernel = Callable[[str, str, int], Column]


def linear_kernel() -> Kernel:
    """Return the linear (dot product) kernel."""
    return dot


def gaussian_kernel(sigma: float) -> Kernel:
    """Return the Gaussian (RBF) kernel, ``exp(-squared distance / (2 sigma^2))``."""
    return lambda left, right, dim: F.exp(
        -squared_distance(left, right, dim) / (2 * sigma**2)
    )


def gaussian_similarities(
    points: np.ndarray, landmarks: np.ndarray, sigma: float
) -> np.ndarray:
    """Compute the pairwise :func:`gaussian_kernel` between ``points`` and ``landmarks``."""
    exponents = squared_distances(points, landmarks) * (-0.5 / sigma**2)
    return np.exp(np.maximum(exponents, _MIN_EXPONENT, out=exponents), out=exponents)


def landmark_similarities(
    points: DataFrame, landmarks: np.ndarray, **kernels: Kernel
) -> DataFrame:
    """Replace ``features`` with one row per 1-based ``landmark`` and one column per named kernel.

    The landmarks are exploded from an array literal, which avoids a join or shuffle.
    """
    if len(landmarks) > MAX_LANDMARKS:
        raise ValueError(
            f"At most {MAX_LANDMARKS} landmarks are supported, not {len(landmarks)}."
        )
    exploded = points.select(
        "*", F.posexplode(constant(landmarks)).alias("_index", "_landmark")
    )
    dim = landmarks.shape[1]
    kernel_cols = {
        name: kernel("features", "_landmark", dim) for name, kernel in kernels.items()
    }
    similarities = exploded.withColumns(
        {"landmark": F.col("_index") + 1, **kernel_cols}
    )
    return similarities.drop("features", "_index", "_landmark")


@dataclass(frozen=True)
class KernelMap:
    """A map to low-dimensional vectors whose dot products approximate a Gaussian kernel.

    Uses the Nystroem method (Williams and Seeger, 2001) to avoid the full kernel matrix, which
    grows quadratically with the number of points.
    """

    landmarks: np.ndarray
    sigma: float
    projection: np.ndarray

    @classmethod
    def from_landmarks(cls, landmarks: np.ndarray, sigma: float) -> Self:
        """Build a map that is exact on the landmarks. A large ``sigma`` yields few dimensions."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            gaussian_similarities(landmarks, landmarks, sigma)
        )
        is_significant = eigenvalues > eigenvalues.max(initial=0) * _MIN_EIGENVALUE
        return cls(
            landmarks,
            sigma,
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        )

    @classmethod
    def from_table(cls, parameters: DataFrame) -> Self:
        """Load a map from a parameter table created by :meth:`to_table`."""
        shapes = {
            "landmarks": (None, None),
            "sigma": (1, 1),
            "projection": (None, None),
        }
        landmarks, sigma, projection = load_matrices(parameters, shapes, first_column=1)
        return cls(landmarks, sigma.item(), projection)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the map to a parameter table."""
        return create_parameter_table(spark, vars(self), first_column=1)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return (
            gaussian_similarities(points, self.landmarks, self.sigma) @ self.projection
        )


def apply_kernel_map(points: DataFrame, kernel_map: KernelMap) -> DataFrame:
    """Replace ``features`` with the transformed vector column ``mapped``."""
    return map_features(points, lambda rows: [kernel_map(rows)], "mapped array<double>")
