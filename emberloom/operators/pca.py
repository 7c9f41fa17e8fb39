"""Principal component analysis (PCA) of standardized ``features``."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.vectors import (
    UNROLLED_WIDTH,
    if_finite,
    linear_map,
    squared_distance,
)
from emberloom.operators.batches import map_finite_vectors
from emberloom.operators.scaling import Moments, Scaling, apply_scaling, moments
from emberloom.sources.tables import collect_model, create_df_from_arrays

_NEGLIGIBLE_LOADING = 1e-9


@dataclass(frozen=True)
class Components:
    """Unit-length principal axes, one per row by descending variance, and their feature scaling."""

    scaling: Scaling
    eigenvalues: np.ndarray
    directions: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to ``(component, dim, eigenvalue, loading)`` rows with 1-based indices."""
        components, dims = np.indices(self.directions.shape).reshape(2, -1)
        return create_df_from_arrays(
            spark,
            "component int, dim int, eigenvalue double, loading double",
            components + 1,
            dims + 1,
            self.eigenvalues[components],
            self.directions.ravel(),
        )

    @classmethod
    def from_table(cls, loadings: DataFrame, scaling: Scaling) -> Self:
        """Load components serialized by :meth:`to_table`."""
        sort_keys = [("component", "ascending"), ("dim", "ascending")]
        table = collect_model(loadings, "loadings").sort_by(sort_keys)
        num_features = len(scaling.mean)
        directions = table["loading"].to_numpy().reshape(-1, num_features)
        return cls(scaling, table["eigenvalue"].to_numpy()[::num_features], directions)


def pca_fit(
    df: DataFrame,
    num_features: int,
    k: int,
    min_eigenvalue: float = 0.0,
    weight: str | None = None,
) -> Components | None:
    """Fit PCA in one pass using :func:`components_from_moments`; return ``None`` if empty."""
    stats = moments(df, num_features, weight)
    return None if stats is None else components_from_moments(stats, k, min_eigenvalue)


def components_from_moments(
    stats: Moments, k: int, min_eigenvalue: float = 0.0
) -> Components:
    """Compute the top ``k`` principal components from feature moments.

    Uses the population covariance. Each component's first non-negligible loading is made positive,
    and components with variance below ``min_eigenvalue`` are set to zero.
    """
    factors = stats.scaling.factors
    eigenvalues, eigenvectors = np.linalg.eigh(
        stats.covariance * np.outer(factors, factors)
    )
    eigenvalues = np.maximum(eigenvalues[::-1][:k], 0)
    directions = eigenvectors.T[::-1][:k]
    first_significant = (abs(directions) > _NEGLIGIBLE_LOADING).argmax(axis=1)
    signs = np.sign(directions[np.arange(len(directions)), first_significant])
    signs[eigenvalues < min_eigenvalue] = 0
    return Components(stats.scaling, eigenvalues, directions * signs[:, None])


def pca_project(df: DataFrame, components: Components) -> DataFrame:
    """Replace ``features`` with the projection ``z`` and squared reconstruction error ``lost``.

    Both are null if the vector has the wrong length or contains a null or non-finite value.
    """
    scaling = components.scaling
    directions = components.directions
    num_features = directions.shape[1]
    if directions.size > UNROLLED_WIDTH:

        def project(features: np.ndarray) -> tuple:
            scaled = scaling.apply(features)
            z = scaled @ directions.T
            return z, np.square(scaled - z @ directions).sum(axis=1)

        schema = "z array<double>, lost double"
        return map_finite_vectors(df, "features", num_features, project, schema)
    z = F.when(F.isnotnull("features"), linear_map("features", directions))
    projected = apply_scaling(df, scaling).withColumn("z", z)
    error = squared_distance("features", "recovered", num_features)
    return (
        pca_recover(projected, components)
        .withColumn("lost", error)
        .drop("features", "recovered")
    )


def pca_recover(projected: DataFrame, components: Components) -> DataFrame:
    """Add ``recovered``, the standardized vector reconstructed from a finite ``z``, else null."""
    directions = components.directions
    k = len(components.directions)
    if directions.size <= UNROLLED_WIDTH:
        return projected.withColumn(
            "recovered", if_finite("z", k, linear_map("z", directions.T))
        )
    schema = "recovered array<double>"
    return map_finite_vectors(
        projected, "z", k, lambda z: [z @ directions], schema, True
    )
