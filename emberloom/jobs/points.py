"""Training and inference jobs for any table with a ``features`` vector column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.functions.vectors import if_finite, is_finite_vector, linear_score
from emberloom.jobs.arguments import Table
from emberloom.operators import svm
from emberloom.operators.anomaly import find_anomalies, fit_detectors
from emberloom.operators.batches import map_finite_vectors
from emberloom.operators.pca import Components, pca_fit, pca_project
from emberloom.operators.polynomial import PolynomialModel, polynomial_predict
from emberloom.operators.sampling import sample_vectors
from emberloom.operators.scaling import Scaling
from emberloom.sources.parameters import (
    load_theta,
    create_parameter_table,
    read_parameters,
)
from emberloom.sources.runs import Run, start_run

# The model name for a saved linear SVM, and the dataset name for rows that do not specify one.
LINEAR_SVM_MODEL = "margins"
DEFAULT_DATASET = "all"


def fit_components(
    points: Table, width: int, output: str | None, k: int = 2
) -> DataFrame:
    """Write the first ``k`` principal components of the rows with ``width`` finite features."""
    spark = points.sparkSession
    components = pca_fit(points.filter(is_finite_vector("features", width)), width, k)
    if components is None:
        raise ValueError(f"No row has {width} finite features.")
    with start_run(spark, output) as run:
        run.write_table("scaling", components.scaling.to_table(spark))
        return run.write_table("components", components.to_table(spark))


def project_points(points: Table, model: str, output: str | None) -> DataFrame:
    """Write each row's projection ``z`` onto the components in the ``model`` run directory.

    ``lost`` is the squared reconstruction error. Both columns are null for invalid features.
    """
    spark = points.sparkSession
    scaling = Scaling.from_table(spark.read.parquet(f"{model}/scaling"))
    components = Components.from_table(
        spark.read.parquet(f"{model}/components"), scaling
    )
    with start_run(spark, output) as run:
        return run.write_table("projected", pca_project(points, components))


def predict_with_polynomial(points: Table, model: str, output: str | None) -> DataFrame:
    """Write each row's ``prediction`` using a saved polynomial model.

    The prediction is null unless ``features`` holds a single finite value.
    """
    spark = points.sparkSession
    polynomial = PolynomialModel.from_table(read_parameters(spark, model))
    cleaned_df = points.withColumn(
        "features", if_finite("features", 1, F.col("features"))
    )
    with start_run(spark, output) as run:
        return run.write_table(
            "predictions", polynomial_predict(cleaned_df, polynomial)
        )


def _is_valid_example(width: int) -> Column:
    return is_finite_vector("features", width) & F.col("target").isin(0, 1)


def _filter_usable_points(
    run: Run, points: DataFrame, is_valid: Column, name: str = "points"
) -> DataFrame:
    """Return the rows valid for training and quarantine the rest in ``unusable_<name>``."""
    if points.filter(is_valid).isEmpty():
        raise ValueError(
            f"None of the {name} is usable; check the width and the targets."
        )
    run.set_aside(f"unusable_{name}", points.filter(~is_valid.eqNullSafe(True)))
    return points.filter(is_valid)


def train_linear_svm(
    points: Table, width: int, output: str | None, c: float = 1.0
) -> DataFrame:
    """Train and save a linear SVM on rows with ``width`` features and a 0/1 ``target``."""
    with start_run(points.sparkSession, output) as run:
        theta = svm.linear_svm_fit(
            _filter_usable_points(run, points, _is_valid_example(width)), width, c
        )
        return run.write_table(
            "model", create_parameter_table(run.spark, {LINEAR_SVM_MODEL: theta})
        )


def classify_with_linear_svm(
    points: Table, model: str, output: str | None
) -> DataFrame:
    """Write each row's ``margin`` and ``prediction`` using a saved linear SVM.

    Both columns are null for invalid features.
    """
    theta = load_theta(read_parameters(points.sparkSession, model), LINEAR_SVM_MODEL)
    margin = if_finite("features", len(theta) - 1, linear_score("features", theta))
    with start_run(points.sparkSession, output) as run:
        return run.write_table(
            "predictions", svm.with_prediction(points.withColumn("margin", margin))
        )


def train_gaussian_svm(
    points: Table,
    width: int,
    output: str | None,
    c: float = 1.0,
    sigma: float = 0.1,
    landmarks: int = 256,
) -> DataFrame:
    """Train and save a Gaussian-kernel SVM on rows with ``width`` features and a 0/1 ``target``.

    Training uses all valid rows, with at most ``landmarks`` sampled as support vectors.
    """
    with start_run(points.sparkSession, output) as run:
        train_df = _filter_usable_points(run, points, _is_valid_example(width)).select(
            "features", "target"
        )
        support_vectors = sample_vectors(train_df, "features", width, landmarks)
        svm_model = svm.gaussian_svm_fit(train_df, support_vectors, c, sigma)
        return run.write_table("model", svm_model.to_table(run.spark))


def classify_with_gaussian_svm(
    points: Table, model: str, output: str | None
) -> DataFrame:
    """Write each row's ``margin`` and ``prediction`` using a saved Gaussian-kernel SVM.

    Both columns are null for invalid features.
    """
    svm_model = svm.KernelSvmModel.from_table(
        read_parameters(points.sparkSession, model)
    )
    width = svm_model.support.shape[1]
    scored_df = map_finite_vectors(
        points,
        "features",
        width,
        lambda batch: [svm_model.margins(batch)],
        "margin double",
        True,
    )
    with start_run(points.sparkSession, output) as run:
        return run.write_table("predictions", svm.with_prediction(scored_df))


def _with_dataset(points: DataFrame) -> DataFrame:
    if "dataset" in points.columns:
        return points
    return points.withColumn("dataset", F.lit(DEFAULT_DATASET))


def train_anomaly_detectors(
    points: Table, examples: Table, width: int, output: str | None
) -> DataFrame:
    """Fit Gaussian anomaly detectors to ``points``, tune them on ``examples`` and save them.

    A ``target`` of 1 marks an anomaly. Tables with a ``dataset`` column get one detector per value.
    """
    with start_run(points.sparkSession, output) as run:
        train_df = _filter_usable_points(
            run, points, is_finite_vector("features", width)
        )
        validation_df = _filter_usable_points(
            run, examples, _is_valid_example(width), "examples"
        )
        detectors_df = fit_detectors(
            _with_dataset(train_df), _with_dataset(validation_df)
        )
        if detectors_df.isEmpty():
            raise ValueError(
                "No data set has both examples and features that all vary."
            )
        return run.write_table("detectors", detectors_df)


def list_anomalies(points: Table, model: str, output: str | None) -> DataFrame:
    """Write the anomalies flagged by saved detectors, skipping rows with invalid features."""
    flagged_df = find_anomalies(
        _with_dataset(points), points.sparkSession.read.parquet(model)
    )
    with start_run(points.sparkSession, output) as run:
        anomalies_df = run.write_table("anomalies", flagged_df)
        run.report(anomalies=run.rows["anomalies"])
    return anomalies_df
