"""Conversions between Arrow batches and NumPy matrices, and shared executor-side math helpers."""

import numpy as np
import pyarrow as pa

_MAX_EXPONENT = 709


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a matrix view of a non-empty batch of equal-length vectors, preserving the dtype."""
    values = vectors.flatten()
    lengths = np.diff(vectors.offsets.to_numpy())
    if vectors.null_count or values.null_count or lengths.min() != lengths.max():
        raise ValueError("Vectors must be equally long and hold no nulls.")
    return values.to_numpy().reshape(len(vectors), -1)


def finite_rows(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the vectors with exactly ``width`` values, all finite, and their mask."""
    valid_mask = vectors.value_lengths().fill_null(-1).to_numpy() == width
    rows = (
        vectors.filter(valid_mask)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
    )
    valid_mask[valid_mask] = finite_mask = np.isfinite(rows).all(axis=1)
    return rows[finite_mask], valid_mask


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_column(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array with one list per row."""
    if isinstance(values, pa.Array):
        return values
    if values.ndim == 1:
        return pa.array(values)
    return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))


def small_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` for two small vectors or matrices without BLAS thread overhead."""
    return np.einsum("i,i" if left.ndim == 1 else "ij,jk", left, right)


def affine(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply an affine transform; ``weights`` has one row per output, with the bias in column 0."""
    return inputs @ weights[:, 1:].T + weights[:, 0]


def affine_gradient(inputs: np.ndarray, grad_output: np.ndarray) -> np.ndarray:
    """Compute the weight gradient of :func:`affine` from its output gradient."""
    return np.column_stack([grad_output.sum(axis=0), grad_output.T @ inputs])


def with_intercept(inputs: np.ndarray) -> np.ndarray:
    """Prepend an intercept column of ones."""
    return np.column_stack([np.ones(len(inputs)), inputs])


def without_bias(weights: np.ndarray) -> np.ndarray:
    """Return a copy with the bias terms zeroed to exclude them from regularization."""
    penalized = np.array(weights, dtype=float)
    penalized[..., 0] = 0
    return penalized


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 1 / (1 + np.exp(np.minimum(-logits, _MAX_EXPONENT)))


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the summed cross-entropy of ``logistic(logits)`` against 0/1 labels."""
    return float(
        np.sum(np.maximum(logits, 0) - labels * logits + np.log1p(np.exp(-abs(logits))))
    )


def one_hot(labels: np.ndarray, num_classes: int) -> np.ndarray:
    """One-hot encode labels in the range 1 to ``num_classes``."""
    return (labels[:, None] == np.arange(1, num_classes + 1)).astype(float)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute squared point-to-centre distances, using direct differences to keep ties exact."""
    distances = np.zeros((len(centres), len(points)))
    for coordinates, centre_coordinates in zip(points.T.astype(float), centres.T):
        diffs = coordinates - centre_coordinates[:, None]
        distances += np.square(diffs, out=diffs)
    return distances.T


def cluster_sums(
    centroids: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> tuple:
    """Assign points to their nearest centroid; return each cluster's weight and weighted sum."""
    assignments = squared_distances(points, centroids).argmin(axis=1)
    num_clusters = len(centroids)
    sums = [
        np.bincount(assignments, coords * weights, num_clusters) for coords in points.T
    ]
    return np.bincount(assignments, weights, num_clusters), np.column_stack(sums)


def moved_centroids(
    centroids: np.ndarray, weights: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Compute updated centroids from :func:`cluster_sums`; empty clusters keep their centroid."""
    return np.divide(
        sums, weights[:, None], out=centroids.astype(float), where=weights[:, None] > 0
    )
