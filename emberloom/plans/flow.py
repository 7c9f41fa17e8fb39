"""Bias-variance analysis of models that predict a dam's outflow from its water level."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.vectors import is_finite
from emberloom.jobs.points import predict_with_polynomial
from emberloom.operators.curves import (
    select_best_trial,
    learning_curve,
    line_learning_curve,
    validation_curve,
)
from emberloom.operators.polynomial import (
    polynomial_fit,
    polynomial_predict,
    with_powers,
)
from emberloom.operators.regression import (
    LeastSquaresSummary,
    least_squares,
    least_squares_by,
    ridge_gradient,
)
from emberloom.operators.scaling import apply_scaling, fit_scaling
from emberloom.plans.inputs import (
    in_split,
    sample_points,
    sample_points_sql,
    unusable_points,
)
from emberloom.session import make_unique_path
from emberloom.sources.runs import RunLog, start_run
from emberloom.sources.tables import create_small_df

DEGREE = 8

_FLOW_SQL = f"""
    SELECT point_id, split, features[1] AS x, target AS y
    FROM ({sample_points_sql(flow=1)}) WHERE isfinite(target)
"""


def _load_points(spark: SparkSession, data_dir: str, degree: int = 1) -> DataFrame:
    """Load the valid points with polynomial features of the water level up to ``degree``."""
    points = sample_points(spark, data_dir, flow=1).filter(is_finite(F.col("target")))
    return with_powers(points, degree) if degree > 1 else points


def _summarize_scaled_splits(
    points: DataFrame, degree: int, *splits: str
) -> dict[str, LeastSquaresSummary]:
    """Return per-split summaries scaled with training statistics; empty without training data."""
    summaries = least_squares_by(points.filter(in_split(*splits)), degree, "split")
    if "train" not in summaries:
        return {}
    scaling = summaries["train"].scaling()
    return {split: summary.scaled(scaling) for split, summary in summaries.items()}


RIDGE_COST_GRADIENT_SQL = f"""
    SELECT
        count(*) AS examples,
        avg(pow(1 + x - y, 2)) / 2 AS plain_cost,
        plain_cost + 1 / (2 * examples) AS cost,
        avg(1 + x - y) AS gradient0,
        avg((1 + x - y) * x) + 1 / examples AS gradient1
    FROM ({_FLOW_SQL}) WHERE split = 'train' HAVING examples > 0
"""


def ridge_cost_gradient(
    spark: SparkSession, data_dir: str, lam: float = 1.0
) -> DataFrame:
    """Compute the ridge cost and gradient of the model ``y = 1 + x`` on the training set."""
    result = ridge_gradient(
        _load_points(spark, data_dir).filter(in_split("train")), np.ones(2), lam
    )
    return result.selectExpr(
        "examples",
        "plain_cost",
        "cost",
        "gradient[0] AS gradient0",
        "gradient[1] AS gradient1",
    )


LINE_LEARNING_CURVE_SQL = f"""
    WITH flow AS ({_FLOW_SQL}),
    fits AS (
        SELECT
            count(*) OVER so_far AS train_size,
            if(
                min(x) OVER so_far < max(x) OVER so_far,
                regr_slope(y, x) OVER so_far,
                avg(y) OVER so_far * x / (1 + x * x)
            ) AS slope,
            avg(y) OVER so_far AS mean_y,
            avg(x) OVER so_far AS mean_x,
            var_pop(y) OVER so_far AS yy,
            covar_pop(x, y) OVER so_far AS xy
        FROM flow WHERE split = 'train' WINDOW so_far AS (ORDER BY point_id)
    ),
    errors AS (
        SELECT train_size, (yy - slope * xy) / 2 AS train_error, (
            SELECT avg(pow(mean_y + slope * (x - mean_x) - y, 2)) / 2 FROM flow WHERE split = 'val'
        ) AS val_error
        FROM fits
    )
    SELECT
        train_size,
        if(train_error < 1e-8, 0, train_error) AS train_error,
        if(val_error < 1e-8, 0, val_error) AS val_error
    FROM errors
"""


def flow_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear regression learning curve, adding one training point at a time."""
    points = _load_points(spark, data_dir)
    val_summary = least_squares(points.filter(in_split("val")), 1)
    return line_learning_curve(
        points.filter(in_split("train")), val_summary, "point_id"
    )


def polynomial_learning_curve(
    spark: SparkSession, data_dir: str, degree: int = DEGREE, lam: float = 0.0
) -> DataFrame:
    """Compute the polynomial regression learning curve, doubling the training set size from 32."""
    points = _load_points(spark, data_dir, degree)
    val_summary = least_squares(points.filter(in_split("val")), degree)
    train = points.filter(in_split("train"))
    sizes = [2**power for power in range(5, 63)]
    return learning_curve(
        train, val_summary, degree, "point_id", sizes, lam, standardize=True
    )


SCALED_HELD_OUT_POWERS_SQL = f"""
    WITH powers AS (SELECT *, pow(x, p) AS value FROM ({_FLOW_SQL}), range(1, 9) AS degrees(p)),
    scaling AS (
        SELECT p, avg(value) AS mean, if(min(value) < max(value), stddev_samp(value), NULL) AS std
        FROM powers WHERE split = 'train' GROUP BY p
    )
    SELECT point_id, split, list(coalesce((value - mean) / std, 0) ORDER BY p) AS scaled
    FROM powers JOIN scaling USING (p) WHERE split IN ('val', 'test') GROUP BY ALL
"""


def scale_held_out_powers(
    spark: SparkSession, data_dir: str, degree: int = DEGREE
) -> DataFrame:
    """Expand held-out points into polynomial features, scaled with the training statistics."""
    points = _load_points(spark, data_dir, degree)
    scaling = fit_scaling(points.filter(in_split("train")))
    if scaling is None:
        return create_small_df(
            spark, "point_id bigint, split string, scaled array<double>"
        )
    held_out = apply_scaling(points.filter(in_split("val", "test")), scaling)
    return held_out.selectExpr("point_id", "split", "features AS scaled")


def flow_polynomial_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    degree: int = DEGREE,
    lam: float = 0.0,
) -> DataFrame:
    """Fit a polynomial model, save it with its scaling statistics, and score held-out points."""
    points = _load_points(spark, data_dir).drop("dataset")
    with start_run(spark, output) as run:
        run.report(unusable_points=unusable_points(spark, data_dir, points, "flow"))
        model = polynomial_fit(points.filter(in_split("train")), degree, lam)
        if model is None:
            schema = "point_id bigint, split string, target double, prediction double"
            return create_small_df(spark, schema)
        run.write_table("model", model.to_table(spark))
    return polynomial_predict(points.filter(in_split("val", "test")), model)


def stored_polynomial_scoring(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict outflow for both labelled and unlabelled points with a saved polynomial model.

    If ``model`` is omitted, :func:`flow_polynomial_regression` fits and saves one first.
    """
    if model is None:
        output = output or make_unique_path(spark, "results")
        flow_polynomial_regression(spark, data_dir, output)
        run = RunLog(spark, output).latest()
        if "model" not in run.rows:
            return create_small_df(
                spark, "point_id bigint, x double, prediction double"
            )
        model = run.path("model")
    points = sample_points(spark, data_dir, flow=1)
    water_levels = points.selectExpr("point_id", "features[0] AS x", "features")
    return predict_with_polynomial(water_levels, model, output)


def flow_validation_curve(
    spark: SparkSession, data_dir: str, degree: int = DEGREE
) -> DataFrame:
    """Compute a polynomial's training and validation error at ten regularization strengths."""
    summaries = _summarize_scaled_splits(
        _load_points(spark, data_dir, degree), degree, "train", "val"
    )
    trials = (
        validation_curve(summaries["train"], summaries.get("val")) if summaries else []
    )
    rows = [
        (lam_no, trial.lam, trial.train_error, trial.val_error)
        for lam_no, trial in enumerate(trials, 1)
    ]
    return create_small_df(
        spark, "lam_no int, lam double, train_error double, val_error double", rows
    )


def flow_model_selection(
    spark: SparkSession, data_dir: str, degree: int = DEGREE
) -> DataFrame:
    """Select the regularization strength by validation error and report that model's test error."""
    summaries = _summarize_scaled_splits(
        _load_points(spark, data_dir, degree), degree, "train", "val", "test"
    )
    rows = []
    if len(summaries) == 3:
        best = select_best_trial(validation_curve(summaries["train"], summaries["val"]))
        rows = [
            (
                best.lam,
                best.train_error,
                best.val_error,
                summaries["test"].cost(best.theta),
            )
        ]
    schema = "lam double, train_error double, val_error double, test_error double"
    return create_small_df(spark, schema, rows)
