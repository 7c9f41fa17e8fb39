"""Tests for the solvers of small symmetric linear systems used in training loops."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from emberloom.functions.symmetric import (
    inverse,
    solve_definite,
    solve_ridge_batch,
    solve_semidefinite,
)

FORK_SCRIPT = """
import subprocess, sys
import numpy as np
from emberloom.functions import symmetric

matrix = 401 * np.eye(401) + 1
subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
symmetric.{call}
"""


def test_all_solvers_agree_on_badly_scaled_system():
    rng = np.random.default_rng(0)
    scales = 10.0 ** np.arange(-2, 3)
    design = rng.normal(size=(30, 5)) * scales
    solution = rng.normal(size=5) / scales
    matrix = design.T @ design
    assert solve_definite(np.tril(matrix), matrix @ solution) == pytest.approx(solution)
    assert solve_semidefinite(matrix, matrix @ solution) == pytest.approx(solution)
    assert inverse(matrix) @ matrix @ solution == pytest.approx(solution)


@pytest.mark.parametrize("unknowns", [1, 4])
def test_batched_ridge_solver_matches_numpy(unknowns):
    data = np.random.default_rng(0).normal(size=(6, 3, unknowns + 1))
    products = (data.mT @ data)[:, :-1]
    rows, columns = np.triu_indices(unknowns, m=unknowns + 1)
    solutions, gains = solve_ridge_batch(products[:, rows, columns], unknowns, lam=2.0)
    expected = np.linalg.solve(
        products[..., :-1] + 2 * np.eye(unknowns), products[..., -1:]
    )
    assert solutions == pytest.approx(expected[..., 0])
    assert gains == pytest.approx((solutions * products[..., -1]).sum(axis=1) / 2)


@pytest.mark.parametrize(
    "call", ["inverse(matrix)", "solve_definite(matrix, matrix[0])"]
)
def test_solvers_are_safe_immediately_after_fork(call):
    script = FORK_SCRIPT.format(call=call)
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, timeout=120
    )
