"""Support vector machines and kernels on the labelled points of ``sample_points``."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.jobs.points import LINEAR_SVM_MODEL
from emberloom.operators import svm
from emberloom.operators.kernels import (
    KernelMap,
    apply_kernel_map,
    gaussian_kernel,
    landmark_similarities,
    linear_kernel,
)
from emberloom.operators.sampling import sample_vectors
from emberloom.plans.inputs import (
    in_split,
    sample_points,
    sample_points_sql,
    load_weights,
    theta_sql,
    unusable_points,
)
from emberloom.sources.parameters import load_matrices, create_parameter_table
from emberloom.sources.runs import start_run
from emberloom.sources.tables import create_small_df

SIGMA = 0.1
LANDMARKS = 256
GRID_LANDMARKS = 512


def _load_labelled_points(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    return sample_points(spark, data_dir, **{dataset: 2}).filter(
        F.col("target").isin(0, 1)
    )


def _sample_landmarks(points: DataFrame, count: int) -> np.ndarray:
    return sample_vectors(points, "point_id", 2, count)


def linear_svm(
    spark: SparkSession, data_dir: str, output: str | None = None, c: float = 1.0
) -> DataFrame:
    """Train and save a linear SVM on the ``margins`` dataset, and return a one-row summary."""
    points = _load_labelled_points(spark, data_dir, "margins")
    with start_run(spark, output) as run:
        run.report(unusable_points=unusable_points(spark, data_dir, points, "margins"))
        theta = svm.linear_svm_fit(points, 2, c)
        run.write_table(
            "model", create_parameter_table(spark, {LINEAR_SVM_MODEL: theta})
        )
    parameters = dict(zip(("bias", "w1", "w2"), map(F.lit, theta.tolist())))
    metrics = svm.linear_svm_evaluate(points, theta, c).withColumns(parameters)
    return metrics.select("examples", "w1", "w2", "bias", "objective", "accuracy")


def gaussian_svm(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    c: float = 1.0,
    sigma: float = SIGMA,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Train and save a Gaussian-kernel SVM, and classify every labelled point in ``swirls``."""
    points = _load_labelled_points(spark, data_dir, "swirls")
    train = points.filter(in_split("train"))
    with start_run(spark, output) as run:
        run.report(unusable_points=unusable_points(spark, data_dir, points, "swirls"))
        svm_model = svm.gaussian_svm_fit(
            train, _sample_landmarks(train, landmarks), c, sigma
        )
        run.write_table("model", svm_model.to_table(spark))
    scoring_input = points.selectExpr("point_id", "split", "int(target)", "features")
    return svm.gaussian_svm_predict(scoring_input, svm_model)


def svm_grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landmarks: int = GRID_LANDMARKS,
) -> DataFrame:
    """Run a grid search over 64 ``(c, sigma)`` pairs on ``swirls`` and save the best model.

    Smaller bandwidths use more landmarks, up to ``landmarks``. The run report records the landmark
    count and kernel approximation error for each sigma. ``coarse_sigmas`` lists those whose error
    exceeds the tolerance, so their validation results understate achievable performance.
    """
    points = _load_labelled_points(spark, data_dir, "swirls")
    train = points.filter(in_split("train"))
    val = points.filter(in_split("val"))
    with start_run(spark, output) as run:
        candidates = svm.svm_grid_search(
            train, val, _sample_landmarks(train, landmarks)
        )
        best = svm.select_best_candidate(candidates)
        run.write_table("model", best.machine.to_table(spark))
        run.report(c=best.c, sigma=best.sigma, val_error=best.val_error)
        errors = {trial.sigma: trial.kernel_error for trial in candidates}
        run.report(
            landmarks={trial.sigma: len(trial.machine.support) for trial in candidates},
            kernel_errors=errors,
            coarse_sigmas=[
                sigma for sigma in errors if errors[sigma] > svm.KERNEL_TOLERANCE
            ],
        )
    index = {value: position for position, value in enumerate(svm.PARAM_GRID, 1)}
    rows = [
        (
            index[trial.c],
            index[trial.sigma],
            trial.c,
            trial.sigma,
            trial.val_error,
            trial is best,
        )
        for trial in candidates
    ]
    schema = (
        "c_no int, sigma_no int, c double, sigma double, val_error double, best boolean"
    )
    return create_small_df(spark, schema, rows)


_SUPPORT_PAIRS_SQL = f"""
    SELECT
        point_id,
        i AS landmark,
        theta[1] AS coefficient,
        features[1] * theta[2] + features[2] * theta[3] AS linear,
        exp(-(pow(features[1] - theta[2], 2) + pow(features[2] - theta[3], 2)) / 0.02) AS gaussian
    FROM ({sample_points_sql(swirls=2)}), ({theta_sql("support")})
"""

LANDMARK_KERNELS_SQL = (
    f"SELECT point_id, landmark, linear, gaussian FROM ({_SUPPORT_PAIRS_SQL})"
)


def landmark_kernels(
    spark: SparkSession, data_dir: str, sigma: float = SIGMA
) -> DataFrame:
    """Compute the linear and Gaussian kernels between each point and each stored support vector."""
    (support_vectors,) = load_matrices(
        load_weights(spark, data_dir), {"support": (None, 3)}
    )
    points = sample_points(spark, data_dir, swirls=2).select("point_id", "features")
    return landmark_similarities(
        points,
        support_vectors[:, 1:],
        linear=linear_kernel(),
        gaussian=gaussian_kernel(sigma),
    )


KERNEL_MACHINE_SCORES_SQL = f"""
    SELECT
        point_id,
        any_value(weight) + sum(coefficient * gaussian) AS margin,
        (margin >= 0)::INTEGER AS prediction
    FROM ({_SUPPORT_PAIRS_SQL}), (SELECT weight FROM model_weights WHERE matrix = 'support_bias')
    GROUP BY point_id
"""


def gaussian_svm_scoring(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Classify every point in ``swirls`` with the stored Gaussian-kernel SVM.

    A trained ``model`` stores its own kernel bandwidth; the default warehouse model uses ``SIGMA``.
    """
    parameters = load_weights(spark, data_dir, model)
    svm_model = svm.KernelSvmModel.from_table(parameters, None if model else SIGMA)
    points = sample_points(spark, data_dir, swirls=2).select("point_id", "features")
    return svm.gaussian_svm_predict(points, svm_model)


def kernel_feature_map(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sigma: float = SIGMA,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Fit, save and apply a feature map whose dot products approximate the Gaussian kernel."""
    points = sample_points(spark, data_dir, swirls=2).select("point_id", "features")
    with start_run(spark, output) as run:
        kernel_map = KernelMap.from_landmarks(
            _sample_landmarks(points, landmarks), sigma
        )
        run.write_table("mapping", kernel_map.to_table(spark))
    return apply_kernel_map(points, kernel_map)
