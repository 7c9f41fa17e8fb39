"""Gaussian models, anomaly detection and PCA for gauge and server readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.jobs.points import fit_components, project_points
from emberloom.jobs.tables import fit_table_bases, project_table
from emberloom.operators.anomaly import (
    find_anomalies,
    fit_correlated,
    fit_detectors,
    log_density,
)
from emberloom.operators.pca import pca_fit, pca_project, pca_recover
from emberloom.operators.scaling import feature_statistics
from emberloom.plans.inputs import (
    in_split,
    sample_points,
    sample_points_sql,
    unusable_points,
)
from emberloom.session import make_unique_path
from emberloom.sources.runs import Run, RunLog, start_run
from emberloom.sources.tables import load_table, create_small_df

WIDTHS = {"gauges": 2, "servers": 11}

_GAUSSIANS_SQL = f"""
    measured AS (
        SELECT point_id, dataset, split, target,
            generate_subscripts(features, 1)::INTEGER AS dim, unnest(features) AS value
        FROM ({sample_points_sql(**WIDTHS)})
    ),
    gaussians AS (
        SELECT dataset, dim, count(*) AS examples, avg(value) AS mean,
            if(min(value) < max(value), var_pop(value), 0) AS variance
        FROM measured WHERE split = 'train' GROUP BY dataset, dim
    )
"""

DETECTORS_SQL = f"""
    {_GAUSSIANS_SQL},
    densities AS MATERIALIZED (
        SELECT point_id, dataset, split, target,
            -sum(ln(2 * pi() * variance) + pow(value - mean, 2) / variance ORDER BY dim) / 2
                AS log_density,
            exp(log_density) AS density
        FROM measured JOIN gaussians USING (dataset, dim)
        WHERE dataset NOT IN (SELECT dataset FROM gaussians WHERE variance = 0)
        GROUP BY point_id, dataset, split, target
    ),
    labelled AS (SELECT * FROM densities WHERE split = 'val' AND target IN (0, 1)),
    thresholds AS (
        SELECT dataset, unnest([0, high] || [low + k * ((high - low) / 1000) FOR k IN range(1000)])
            AS epsilon
        FROM (SELECT dataset, min(density) AS low, max(density) AS high FROM labelled GROUP BY ALL)
    ),
    detectors AS (
        SELECT dataset, epsilon,
            count(*) FILTER (density < epsilon AND target = 1) AS tp,
            count(*) FILTER (density < epsilon AND target = 0) AS fp,
            count(*) FILTER (density >= epsilon AND target = 1) AS fn,
            if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
        FROM labelled JOIN (SELECT DISTINCT * FROM thresholds) USING (dataset)
        GROUP BY dataset, epsilon
        QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY f1 DESC, epsilon) = 1
    )
"""


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gauge and server readings that have complete, finite feature vectors."""
    return sample_points(spark, data_dir, **WIDTHS)


def _fit_detectors(readings: DataFrame) -> DataFrame:
    return fit_detectors(
        readings.filter(in_split("train")), readings.filter(in_split("val"))
    )


def _store_detectors(run: Run, data_dir: str, readings: DataFrame) -> DataFrame:
    run.report(unusable_points=unusable_points(run.spark, data_dir, readings, *WIDTHS))
    return run.write_table("detectors", _fit_detectors(readings))


GAUSSIAN_FIT_SQL = f"WITH {_GAUSSIANS_SQL} SELECT * FROM gaussians"


def gaussian_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean and population variance of each feature from the training readings."""
    train = _load_readings(spark, data_dir).filter(in_split("train"))
    return feature_statistics(train, ["dataset"]).drop("std")


def gaussian_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's log density under diagonal- and full-covariance Gaussian models."""
    readings = _load_readings(spark, data_dir)
    full_models = fit_correlated(
        readings.filter(in_split("train")), max(WIDTHS.values())
    )
    diagonal_models = {
        dataset: model.uncorrelated() for dataset, model in full_models.items()
    }
    return readings.select(
        "point_id",
        "dataset",
        log_density(diagonal_models).alias("log_density_diagonal"),
        log_density(full_models).alias("log_density_full"),
    )


BEST_THRESHOLDS_SQL = (
    f"WITH {DETECTORS_SQL} SELECT dataset, epsilon, f1, tp, fp, fn FROM detectors"
)


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the density threshold that maximizes validation F1 for each dataset."""
    return _fit_detectors(_load_readings(spark, data_dir)).drop("means", "variances")


ANOMALY_DETECTORS_SQL = f"""
    WITH {DETECTORS_SQL}
    SELECT dataset, means, variances, epsilon, f1, tp, fp, fn
    FROM detectors JOIN (
        SELECT dataset, list(mean ORDER BY dim) AS means, list(variance ORDER BY dim) AS variances
        FROM gaussians GROUP BY dataset
    ) USING (dataset)
"""


def anomaly_detectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, tune and save each dataset's detector as the initial model for streaming alerts."""
    with start_run(spark, output) as run:
        return _store_detectors(run, data_dir, _load_readings(spark, data_dir))


TRAINING_OUTLIERS_SQL = f"""
    WITH {DETECTORS_SQL}
    SELECT point_id, dataset, log_density, epsilon
    FROM densities JOIN detectors USING (dataset) WHERE split = 'train' AND density < epsilon
"""


def detect_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, tune and save the detectors, and return the outliers in the training split."""
    readings = _load_readings(spark, data_dir)
    with start_run(spark, output) as run:
        detectors = _store_detectors(run, data_dir, readings)
        anomalies = find_anomalies(readings.filter(in_split("train")), detectors)
        outliers = run.write_table(
            "outliers",
            anomalies.select("point_id", "dataset", "log_density", "epsilon"),
        )
        counts = outliers.agg(
            *(F.count_if(F.col("dataset") == name).alias(name) for name in WIDTHS)
        )
        run.report(outliers=counts.first().asDict())
    return outliers


def _load_server_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_points(spark, data_dir, servers=WIDTHS["servers"]).select(
        "point_id", "features"
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the server readings and their explained variance."""
    components = pca_fit(
        _load_server_readings(spark, data_dir), WIDTHS["servers"], WIDTHS["servers"]
    )
    if components is None:
        return create_small_df(
            spark, "component int, dim int, eigenvalue double, loading double"
        )
    return components.to_table(spark)


def pca_project_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each server reading onto two principal components, then reconstruct it."""
    servers = _load_server_readings(spark, data_dir)
    components = pca_fit(servers, WIDTHS["servers"], 2)
    if components is None:
        return create_small_df(
            spark, "point_id bigint, z1 double, z2 double, recovered array<double>"
        )
    reconstructed = pca_recover(pca_project(servers, components), components)
    return reconstructed.selectExpr("point_id", "z[0] AS z1", "z[1] AS z2", "recovered")


def held_out_projections(
    spark: SparkSession, data_dir: str, model: str | None = None, k: int = 3
) -> DataFrame:
    """Project the held-out server readings onto stored principal components.

    If ``model`` is omitted, the components are fitted on the training split. A large reconstruction
    error (``lost``) indicates a reading that deviates from the normal correlation structure.
    """
    servers = sample_points(spark, data_dir, servers=WIDTHS["servers"])
    if model is None:
        train = servers.filter(in_split("train"))
        output = make_unique_path(spark, "results")
        if train.isEmpty():
            return create_small_df(
                spark, "point_id bigint, z array<double>, lost double"
            )
        fit_components(train, WIDTHS["servers"], output, k)
        model = RunLog(spark, output).latest().location
    held_out = servers.filter(in_split("val", "test")).select("point_id", "features")
    return project_points(held_out, model, None)


def stored_basis_projection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    k: int = 2,
) -> DataFrame:
    """Project and reconstruct each dataset's valid held-out points using its stored PCA basis.

    If ``model`` is omitted, the bases are first fitted on the training split and saved.
    """
    points = load_table(spark, data_dir, "sample_points")
    if model is None:
        output = output or make_unique_path(spark, "results")
        fit_table_bases(
            points.filter(in_split("train")), output, dataset="dataset", k=k
        )
        model = RunLog(spark, output).latest().location
    held_out = points.filter(in_split("val", "test")).select(
        "point_id", "dataset", "features"
    )
    return (
        project_table(held_out, model, output).filter(F.isnotnull("z")).drop("features")
    )
