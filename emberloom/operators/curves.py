"""Learning and validation curves for linear models. Errors exclude the regularization penalty."""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.operators.ordering import keys_at_positions, running_totals
from emberloom.operators.regression import LeastSquaresSummary, least_squares_by
from emberloom.operators.scaling import Scaling
from emberloom.sources.tables import create_small_df

# Default regularization strengths for a validation curve.
PENALTIES = (0.0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)

_CURVE_SCHEMA = "train_size bigint, train_error double, val_error double"
_ERROR_ABS_TOLERANCE = 1e-8
_ERROR_REL_TOLERANCE = 1e-9


class Trial(NamedTuple):
    """A fitted model and its errors; ``val_error`` is ``None`` if there are no validation rows."""

    lam: float
    theta: np.ndarray
    train_error: float
    val_error: float | None


def _run_trial(
    train: LeastSquaresSummary, val: LeastSquaresSummary | None, lam: float
) -> Trial:
    theta = train.fit(lam)
    return Trial(
        lam, theta, float(train.cost(theta)), float(val.cost(theta)) if val else None
    )


def validation_curve(
    train: LeastSquaresSummary,
    val: LeastSquaresSummary | None,
    penalties: Sequence[float] = PENALTIES,
) -> list[Trial]:
    """Fit one ridge model per penalty from the summaries, without rescanning the data."""
    return [_run_trial(train, val, lam) for lam in penalties]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the least regularized trial with the lowest validation error, within tolerance."""
    error_threshold = min(trial.val_error for trial in trials) * (
        1 + _ERROR_REL_TOLERANCE
    )
    tied_trials = (trial for trial in trials if trial.val_error <= error_threshold)
    return min(tied_trials, key=lambda trial: trial.lam)


def learning_curve(
    train_df: DataFrame,
    val: LeastSquaresSummary | None,
    num_features: int,
    order_by: str,
    train_sizes: Sequence[int],
    lam: float = 0.0,
    standardize: bool = False,
) -> DataFrame:
    """Return ``(train_size, train_error, val_error)`` for models fit on prefixes of ``train_df``.

    The result has a row for each of ``train_sizes`` below the row count and one for the full table.
    ``order_by`` must be a unique integer column. The segments between consecutive sizes are
    summarized in one pass and then accumulated. With ``standardize``, all fits use the scaling of
    the full table.
    """
    boundaries = keys_at_positions(train_df, order_by, train_sizes)
    segment_id = F.expr(
        " + ".join(["0", *(f"int(`{order_by}` > {end}L)" for end in boundaries)])
    )
    segments = least_squares_by(
        train_df.withColumn("_stretch", segment_id), num_features, "_stretch"
    )
    prefixes = list(itertools.accumulate(segments[index] for index in sorted(segments)))
    scaling = Scaling(np.zeros(num_features), np.ones(num_features))
    if standardize and prefixes:
        scaling = prefixes[-1].scaling()
    rows = []
    for prefix in prefixes:
        trial = _run_trial(prefix.scaled(scaling), val and val.scaled(scaling), lam)
        rows.append((prefix.count, trial.train_error, trial.val_error))
    return create_small_df(train_df.sparkSession, _CURVE_SCHEMA, rows)


def line_learning_curve(
    train_df: DataFrame, val: LeastSquaresSummary | None, order_by: str
) -> DataFrame:
    """Compute the learning curve of unregularized simple linear regression at every training size.

    Each fit is computed in closed form from running sums. Points are shifted relative to the first,
    which keeps the sums small and makes the variance exactly 0 when x is constant; such a prefix
    uses the minimum-norm solution. Errors at the level of floating-point noise are returned as 0.
    """
    points = train_df.select(
        order_by, F.col("features")[0].alias("x"), F.col("target").alias("y")
    )
    origin = points.orderBy(order_by).first()
    if origin is None:
        return create_small_df(train_df.sparkSession, _CURVE_SCHEMA)
    x = F.col("x") - origin.x
    y = F.col("y") - origin.y
    sums = running_totals(
        points, order_by, m=F.lit(1), sx=x, sy=y, sxx=x * x, sxy=x * y, syy=y * y
    )
    centred = sums.select(
        "m",
        (F.expr("sx / m") + origin.x).alias("mean_x"),
        (F.expr("sy / m") + origin.y).alias("mean_y"),
        F.expr("sxx - sx * sx / m AS xx"),
        F.expr("sxy - sx * sy / m AS xy"),
        F.expr("syy - sy * sy / m AS yy"),
    )
    slope = F.expr("if(xx > 0, xy / xx, mean_y * mean_x / (1 + mean_x * mean_x))")
    fits = centred.withColumn("slope", slope).selectExpr(
        "m AS train_size",
        "(yy - if(xx > 0, slope * xy, 0)) / (2 * m) AS train_error",
        "array(mean_y - slope * mean_x, slope) AS theta",
    )
    val_error = val.cost_column("theta") if val else F.lit(None).cast("double")
    error_cols = (
        F.when(F.col(name) < _ERROR_ABS_TOLERANCE, 0.0)
        .otherwise(F.col(name))
        .alias(name)
        for name in ("train_error", "val_error")
    )
    return fits.withColumn("val_error", val_error).select("train_size", *error_cols)
