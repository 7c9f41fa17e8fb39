"""Vector helpers shared by the embedding operators."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberloom.functions.vectors import is_finite


def is_finite_nonzero(vector: str) -> Column:
    """Return false for null, empty or zero vectors and those with null or non-finite elements."""
    is_valid = F.forall(vector, is_finite) & F.exists(vector, lambda x: x != 0)
    return F.coalesce(is_valid, F.lit(False))


def l2_norm(vector: Column) -> Column:
    """Compute the L2 norm of a vector in double precision."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row of a matrix in double precision. Rows must be non-zero."""
    scaled = np.divide(vectors, np.abs(vectors).max(axis=1, keepdims=True), dtype=float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
