"""Binary and one-vs-rest logistic regression on ``(features, target)`` rows.

The cost is the mean cross-entropy plus ``lam / 2m`` times the squared weights, excluding intercepts.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.functions.matrices import (
    affine,
    affine_gradient,
    log_loss,
    logistic,
    one_hot,
    small_product,
    with_intercept,
    without_bias,
)
from emberloom.functions.symmetric import inverse
from emberloom.functions.vectors import cross_entropy, linear_score, sigmoid
from emberloom.operators.batches import map_features
from emberloom.operators.blocks import Blocks, labelled_blocks
from emberloom.operators.minimize import newton, quasi_newton
from emberloom.operators.regression import penalized_gradient

_WHITENING_DAMPING = 0.005


def logistic_predict(points: DataFrame, theta: np.ndarray) -> DataFrame:
    """Add ``probability`` and ``prediction``, which is 1 when the probability is at least 0.5."""
    scored = points.withColumn("probability", sigmoid(linear_score("features", theta)))
    return scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def logistic_gradient(
    points: DataFrame, theta: np.ndarray, lam: float = 0.0
) -> DataFrame:
    """Return one ``(examples, plain_cost, cost, gradient)`` row at ``theta``; none for empty input."""
    score, target = F.col("score"), F.col("target")
    losses = points.withColumn("score", linear_score("features", theta)).withColumns(
        {"loss": cross_entropy(score, target), "error": sigmoid(score) - target}
    )
    return penalized_gradient(losses, theta, lam)


def _newton_sums(theta: np.ndarray, features: np.ndarray, targets: np.ndarray) -> tuple:
    """Return a block's loss, gradient, Hessian and absolute gradient sums for :func:`newton`."""
    design = with_intercept(features)
    scores = design @ theta
    probabilities = logistic(scores)
    errors = probabilities - targets
    hessian = (design.T * (probabilities * (1 - probabilities))) @ design
    return (
        log_loss(scores, targets),
        errors @ design,
        hessian,
        abs(errors) @ abs(design),
    )


def logistic_fit(
    points: DataFrame, num_features: int, lam: float = 0.0, max_iter: int = 400
) -> tuple[np.ndarray, float]:
    """Fit logistic regression to 0/1 targets and return the parameters and their cost.

    Newton's method takes about ten passes regardless of feature scaling. For empty input, all
    parameters stay 0.
    """
    ridge = np.diag(without_bias(np.full(num_features + 1, lam)))
    with labelled_blocks(points) as blocks:

        def objective(theta: np.ndarray) -> tuple:
            penalty_gradient = ridge @ theta
            return blocks.mean(
                partial(_newton_sums, theta),
                theta @ penalty_gradient / 2,
                penalty_gradient,
                ridge,
                abs(penalty_gradient),
            )

        return newton(objective, np.zeros(num_features + 1), max_iter)


def input_whitener(blocks: Blocks, num_features: int, scale: float) -> np.ndarray:
    """Return the damped inverse of the second-moment matrix of ``[1, features / scale]``.

    Neighbouring pixels are highly correlated, which slows convergence. Preconditioning gradients
    with this matrix reaches the same minimum in about a third of the passes.
    """

    def compute_gram(features: np.ndarray, _: np.ndarray) -> tuple:
        design = with_intercept(features / scale)
        return (design.T @ design,)

    (second_moments,) = blocks.mean(compute_gram, np.eye(num_features + 1))
    damping = _WHITENING_DAMPING * np.trace(second_moments)
    return inverse(
        second_moments + np.diag(without_bias(np.full(num_features + 1, damping)))
    )


def one_vs_rest_fit(
    points: DataFrame,
    num_features: int,
    num_classes: int,
    lam: float = 0.1,
    max_iter: int = 50,
    scale: float = 1.0,
) -> tuple[np.ndarray, list[float]]:
    """Fit one-vs-rest models, returning one row of parameters per target 1 to ``num_classes``.

    The models are independent, but they are trained in the same passes over the data, for
    ``max_iter`` iterations or until convergence. Also returns their total cost per iteration.
    """
    shape = (num_classes, num_features + 1)
    with labelled_blocks(points) as blocks:
        whitener = input_whitener(blocks, num_features, scale)

        def objective(flat_thetas: np.ndarray) -> tuple:
            thetas = flat_thetas.reshape(shape)

            def compute_loss_and_gradient(
                features: np.ndarray, targets: np.ndarray
            ) -> tuple:
                inputs = features / scale
                one_hot_targets = one_hot(targets, num_classes)
                scores = affine(inputs, thetas)
                gradient = affine_gradient(inputs, logistic(scores) - one_hot_targets)
                return log_loss(scores, one_hot_targets), gradient.ravel()

            weights = without_bias(thetas).ravel()
            return blocks.mean(
                compute_loss_and_gradient,
                lam * np.square(weights).sum() / 2,
                lam * weights,
            )

        def precondition(flat_gradient: np.ndarray) -> np.ndarray:
            return small_product(flat_gradient.reshape(shape), whitener).ravel()

        flat_thetas, costs = quasi_newton(
            objective, np.zeros(shape).ravel(), precondition, max_iter
        )
    return flat_thetas.reshape(shape), costs


def best_class(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-scoring class (1-based) and its score; ties go to the first class."""
    return scores.argmax(axis=1) + 1, scores.max(axis=1)


def one_vs_rest_predict(
    points: DataFrame, thetas: np.ndarray, scale: float = 1.0
) -> DataFrame:
    """Replace ``features`` with the top-scoring class (``prediction``) and its score (``margin``)."""
    schema = "prediction int, margin double"
    return map_features(
        points, lambda inputs: best_class(affine(inputs, thetas)), schema, scale
    )
