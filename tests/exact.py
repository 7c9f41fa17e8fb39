"""In-memory reference SVM solver for validating the distributed fits."""

import numpy as np


def hinge_objective(
    features: np.ndarray, targets: np.ndarray, theta: np.ndarray, c: float
) -> float:
    """Return half the squared L2 norm of the weights plus ``c`` times the total hinge loss."""
    margins = (2 * targets - 1) * (features @ theta[1:] + theta[0])
    return theta[1:] @ theta[1:] / 2 + c * np.maximum(0, 1 - margins).sum()


def minimize_hinge_objective(
    features: np.ndarray, targets: np.ndarray, c: float
) -> np.ndarray:
    """Return the minimizer of :func:`hinge_objective` using a primal-dual interior-point method."""
    feature_means = features.mean(axis=0)
    signed_features = (
        np.column_stack([np.ones(len(targets)), features - feature_means])
        * (2 * targets - 1)[:, None]
    )
    penalty = np.r_[0.0, np.ones(features.shape[1])]
    theta = np.zeros(len(penalty))
    dual = np.full(len(targets), c / 2)
    slack = np.full(len(targets), 2.0)
    surplus = np.ones(len(targets))
    while (duality_gap := dual @ surplus + (c - dual) @ slack) > 1e-7 * (
        theta**2 @ penalty + c * slack.sum()
    ):
        barrier = 0.2 * duality_gap / (2 * len(targets))
        weights = 1 / (slack / (c - dual) + surplus / dual)
        residual = 1 - signed_features @ theta - barrier / (c - dual) + barrier / dual
        newton_matrix = (
            np.diag(penalty) + (signed_features.T * weights) @ signed_features
        )
        theta_step = np.linalg.solve(
            newton_matrix,
            signed_features.T @ (dual + weights * residual) - penalty * theta,
        )
        dual_step = weights * (residual - signed_features @ theta_step)
        slack_step = (barrier + slack * dual_step) / (c - dual) - slack
        surplus_step = (barrier - surplus * dual_step) / dual - surplus
        steps = np.r_[dual_step, -dual_step, slack_step, surplus_step]
        step_size = min(
            1, 0.95 / np.max(-steps / np.r_[dual, c - dual, slack, surplus])
        )
        theta = theta + step_size * theta_step
        dual = dual + step_size * dual_step
        slack = slack + step_size * slack_step
        surplus = surplus + step_size * surplus_step
    return np.r_[theta[0] - theta[1:] @ feature_means, theta[1:]]
