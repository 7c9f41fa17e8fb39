"""Solvers for the small symmetric linear systems used in training loops.

These avoid LU decomposition, which ``numpy.linalg.solve`` and ``inv`` use. Starting Spark forks
the process, and the multithreaded LU in OpenBLAS 0.3.30 can deadlock after a fork.
"""

import numpy as np

_DIAGONAL_JITTER = 1e-13


def inverse(matrix: np.ndarray) -> np.ndarray:
    """Return the inverse of a symmetric matrix, or its pseudo-inverse if it is singular."""
    return np.linalg.pinv(matrix, hermitian=True)


def solve_semidefinite(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive semidefinite system that may be singular or badly scaled."""
    scales = np.sqrt(np.diag(matrix))
    scales[scales == 0] = 1.0
    return np.linalg.lstsq(matrix / np.outer(scales, scales), rhs / scales)[0] / scales


def solve_definite(lower: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system from its lower triangle. Modifies ``lower`` in place."""
    lower[np.diag_indices(len(lower))] *= 1 + _DIAGONAL_JITTER * len(lower)
    factor = np.linalg.cholesky(lower)
    solution = np.array(rhs, dtype=float)
    for row in range(len(solution)):
        solution[row] = (solution[row] - factor[row, :row] @ solution[:row]) / factor[
            row, row
        ]
    for row in reversed(range(len(solution))):
        solution[row] /= factor[row, row]
        solution[:row] -= solution[row] * factor[row, :row]
    return solution


def packed_size(num_features: int) -> int:
    """Return the number of packed values per problem that :func:`solve_ridge_batch` expects."""
    return num_features * (num_features + 3) // 2


def solve_ridge_batch(
    packed: np.ndarray, num_features: int, lam: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve one ridge regression per row, packed as the row-major upper triangle of [X'X | X'y].

    Also returns each solution's cost reduction relative to all-zero coefficients. Vectorizing
    Gaussian elimination across the batch is several times faster than one LAPACK call per problem.
    """
    rows = np.split(
        np.array(packed.T, order="C"), np.cumsum(np.arange(num_features + 1, 2, -1))
    )
    for i, row in enumerate(rows):
        row[0] += lam
        for offset, target_row in enumerate(rows[i + 1 :], 1):
            target_row -= row[offset] / row[0] * row[offset:]
    solutions = np.empty((num_features, len(packed)))
    for i, row in reversed(list(enumerate(rows))):
        solutions[i] = (row[-1] - (row[1:-1] * solutions[i + 1 :]).sum(axis=0)) / row[0]
    return solutions.T, sum(row[-1] ** 2 / row[0] for row in rows) / 2
