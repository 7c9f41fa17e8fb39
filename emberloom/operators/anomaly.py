"""Anomaly detection with one Gaussian model per ``dataset``, for a small number of datasets.

Input rows are ``(dataset, features)``. Labelled rows also have a ``target``, which is 1 for an
anomaly. Each pass processes all datasets together.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberloom.functions.evaluation import once
from emberloom.functions.vectors import (
    is_finite_vector,
    mahalanobis,
    scaled_squared_distance,
)
from emberloom.operators.scaling import feature_statistics, moments_by
from emberloom.sources.tables import collect_model, create_small_df

MAX_DATASETS = 100
THRESHOLD_STEPS = 1000

_SINGULAR_TOLERANCE = 1e-12
_DETECTOR_SCHEMA = (
    "dataset string, means array<double>, variances array<double>, "
    "epsilon double, f1 double, tp bigint, fp bigint, fn bigint"
)


@dataclass(frozen=True)
class Gaussian:
    """A Gaussian with a full covariance matrix, or a variance vector for independent features."""

    mean: np.ndarray
    covariance: np.ndarray

    def uncorrelated(self) -> Self:
        """Return the model with its off-diagonal covariances dropped."""
        if self.covariance.ndim == 1:
            return self
        return type(self)(self.mean, np.diag(self.covariance))

    def log_density(self) -> Column:
        """Return the log density at ``features``; null for an invalid vector or singular model."""
        variances = self.uncorrelated().covariance
        if not variances.all():
            return F.lit(None).cast("double")
        log_det = np.log(2 * math.pi * variances).sum()
        if self.covariance.ndim == 1:
            distance = scaled_squared_distance("features", self.mean, variances)
        else:
            stddevs = np.sqrt(variances)
            eigvals, eigvecs = np.linalg.eigh(
                self.covariance / np.outer(stddevs, stddevs)
            )
            if eigvals[0] < _SINGULAR_TOLERANCE:
                return F.lit(None).cast("double")
            log_det += np.log(eigvals).sum()
            distance = mahalanobis(
                "features", self.mean, (eigvecs / np.sqrt(eigvals)).T / stddevs
            )
        is_valid = is_finite_vector("features", len(self.mean))
        return F.when(is_valid, (distance + float(log_det)) / -2)


def _lookup_by_dataset(values: Mapping[str, Column | float]) -> Column:
    """Look up the value for each row's dataset, returning null for unknown datasets."""
    case_expr = F.when(F.lit(False), math.nan)
    for dataset, value in values.items():
        case_expr = case_expr.when(F.col("dataset") == dataset, value)
    return case_expr


def log_density(models: Mapping[str, Gaussian]) -> Column:
    """Return each row's log density under its dataset's model."""
    return _lookup_by_dataset(
        {dataset: model.log_density() for dataset, model in models.items()}
    )


def fit_independent(points: DataFrame) -> dict[str, Gaussian]:
    """Fit the mean and population variance of every feature, per dataset."""
    sorted_stats = F.sort_array(F.collect_list(F.struct("dim", "mean", "variance")))
    grouped_stats = feature_statistics(points, ["dataset"]).groupBy("dataset")
    vectors = grouped_stats.agg(
        sorted_stats["mean"].alias("mean"), sorted_stats["variance"].alias("variance")
    )
    rows = collect_model(vectors, "data sets", MAX_DATASETS).to_pylist()
    return {
        row["dataset"]: Gaussian(np.array(row["mean"]), np.array(row["variance"]))
        for row in rows
    }


def fit_correlated(points: DataFrame, num_features: int) -> dict[str, Gaussian]:
    """Fit each dataset's mean and population covariance for up to ``num_features`` features."""
    dataset_moments = moments_by(points, num_features, "dataset")
    return {
        dataset: Gaussian(moments.mean, moments.covariance)
        for dataset, moments in dataset_moments.items()
    }


def _with_density_range(scored: DataFrame) -> DataFrame:
    """Add ``low`` and ``high``, the minimum and maximum density of each row's dataset."""
    min_max_exprs = F.min("density").alias("low"), F.max("density").alias("high")
    ranges = collect_model(
        scored.groupBy("dataset").agg(*min_max_exprs), "data sets", MAX_DATASETS
    )
    datasets, min_densities, max_densities = ranges.to_pydict().values()
    return scored.withColumns(
        {
            "low": _lookup_by_dataset(dict(zip(datasets, min_densities))),
            "high": _lookup_by_dataset(dict(zip(datasets, max_densities))),
        }
    )


def _threshold(step: Column, num_steps: int) -> Column:
    low, high = F.col("low"), F.col("high")
    return F.when(step < num_steps, low + step * ((high - low) / num_steps)).otherwise(
        high
    )


def _first_flagging_step(num_steps: int) -> Column:
    """Return the first step whose threshold exceeds the row's density, else ``num_steps + 1``."""
    density = F.col("density")
    estimate = F.floor(
        F.try_divide(density - F.col("low"), F.col("high") - F.col("low")) * num_steps
    )
    # The estimate can be off by one, so test nearby steps with the comparison used to flag rows.
    candidates = (estimate + offset for offset in range(3))
    matches = (
        F.when(density < _threshold(step, num_steps), step) for step in candidates
    )
    return F.coalesce(*matches, F.lit(num_steps + 1))


def select_threshold(scored: DataFrame, num_steps: int = THRESHOLD_STEPS) -> DataFrame:
    """Compute ``(dataset, epsilon, f1, tp, fp, fn)`` from labelled rows with a ``density``.

    Epsilon is the lowest of ``num_steps + 1`` evenly spaced thresholds that maximizes F1 when
    strictly lower densities are flagged, or 0 if none yields a true positive. Rows are bucketed by
    the first threshold that flags them, so only the bucket counts are shuffled and accumulated.
    """
    counts = (
        _with_density_range(scored.filter(F.col("density").isNotNull()))
        .groupBy(
            "dataset", "low", "high", _first_flagging_step(num_steps).alias("step")
        )
        .agg(
            F.count_if(F.col("target") == 1).alias("faults"), F.count("*").alias("rows")
        )
    )
    dataset_window = Window.partitionBy("dataset")
    candidates = counts.withColumns(
        {
            "epsilon": _threshold(F.col("step"), num_steps),
            "tp": F.sum("faults").over(dataset_window.orderBy("step")),
            "flagged": F.sum("rows").over(dataset_window.orderBy("step")),
            "all_faults": F.sum("faults").over(dataset_window),
        }
    )
    sort_key = F.expr(
        "struct(2 * tp / (flagged + all_faults) AS f1, -step, epsilon, tp, flagged)"
    )
    is_eligible = (F.col("tp") > 0) & (F.col("step") <= num_steps)
    best = candidates.groupBy("dataset", "all_faults").agg(
        F.max(F.when(is_eligible, sort_key)).alias("best")
    )
    return best.selectExpr(
        "dataset",
        "coalesce(best.epsilon, 0) AS epsilon",
        "coalesce(best.f1, 0) AS f1",
        "coalesce(best.tp, 0) AS tp",
        "coalesce(best.flagged - best.tp, 0) AS fp",
        "all_faults - coalesce(best.tp, 0) AS fn",
    )


def fit_detectors(train_df: DataFrame, val_df: DataFrame) -> DataFrame:
    """Fit and tune a detector per dataset, returning one row for each, ready to be stored.

    Each row holds ``means``, ``variances`` and the columns of :func:`select_threshold`. Datasets
    with a constant feature or no labelled rows are omitted.
    """
    models = fit_independent(train_df)
    labelled = val_df.filter(F.col("target").isin(0, 1))
    thresholds = select_threshold(
        labelled.withColumn("density", once(F.exp(log_density(models))))
    )
    rows = [
        (dataset, models[dataset].mean, models[dataset].covariance, *threshold_fields)
        for dataset, *threshold_fields in thresholds.collect()
    ]
    return create_small_df(train_df.sparkSession, _DETECTOR_SCHEMA, rows)


def find_anomalies(points: DataFrame, detectors: DataFrame) -> DataFrame:
    """Return rows with a density below the threshold, adding ``log_density`` and ``epsilon``.

    ``points`` can be a batch or streaming DataFrame.
    """
    models, epsilons = {}, {}
    for row in collect_model(detectors, "detectors", MAX_DATASETS).to_pylist():
        models[row["dataset"]] = Gaussian(
            np.array(row["means"]), np.array(row["variances"])
        )
        epsilons[row["dataset"]] = row["epsilon"]
    scored = points.withColumn("log_density", once(log_density(models)))
    with_threshold = scored.withColumn("epsilon", _lookup_by_dataset(epsilons))
    return with_threshold.filter(F.exp("log_density") < F.col("epsilon"))
