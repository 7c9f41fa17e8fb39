"""Classifiers for the labelled files in the ``csv_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.vectors import cross_features
from emberloom.jobs.classification import (
    CHIP_FIELDS,
    CLINIC_FIELDS,
    EXAM_FIELDS,
    predict_chips,
    classify_with_forest,
    store_train_test,
    train_admissions,
    train_chip_test,
)
from emberloom.jobs.tables import classify_table, train_table_svm
from emberloom.operators.logistic import logistic_gradient, logistic_predict
from emberloom.plans.inputs import (
    load_csv_lines,
    load_csv_points,
    csv_points_sql,
    load_weights,
    theta_sql,
)
from emberloom.sources.parameters import load_theta
from emberloom.sources.runs import RunLog, start_run
from emberloom.sources.tables import create_small_df

CLINIC_FILES = ("clinic_train", "clinic_test")


def admission_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an admission classifier on two exam scores and score every applicant."""
    return train_admissions(load_csv_lines(spark, data_dir, "exams"), output)


def chip_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a nonlinear pass/fail classifier on two chip test results and score every chip."""
    return train_chip_test(load_csv_lines(spark, data_dir, "chips"), output)


def clinic_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest on the clinic training set and classify the test set."""
    train, test = (load_csv_lines(spark, data_dir, name) for name in CLINIC_FILES)
    return classify_with_forest(train, test, output)


def table_svm_classification(
    spark: SparkSession, data_dir: str, output: str | None = None, c: float = 1.0
) -> DataFrame:
    """Train a linear SVM on the clinic training set, save it, and classify all cases.

    Loading, training and classification are separate runs. Returns an empty DataFrame unless
    the training set contains both classes.
    """
    input_dfs = (
        load_csv_lines(spark, data_dir, name).withColumn("file_name", F.lit(name))
        for name in CLINIC_FILES
    )
    with start_run(spark, output) as run:
        train, test = store_train_test(run, *input_dfs, CLINIC_FIELDS)
    if train.select("target").distinct().count() < 2:
        return create_small_df(
            spark, "line_id bigint, file_name string, margin double, prediction int"
        )
    train_table_svm(train, run.output, c=c)
    model_path = RunLog(spark, run.output).latest().location
    all_cases = train.unionByName(test).select("line_id", "file_name", "features")
    return classify_table(all_cases, model_path, run.output).drop("features")


ADMISSION_SCORES_SQL = f"""
    SELECT
        line_id,
        1 / (1 + exp(-(theta[1] + theta[2] * v[1] + theta[3] * v[2]))) AS probability,
        (probability >= 0.5)::INTEGER AS prediction
    FROM ({csv_points_sql("exams", 3)}), ({theta_sql("exams")})
"""


def admission_scoring(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Score every applicant with the saved logistic regression model."""
    theta = load_theta(load_weights(spark, data_dir, model), "exams", 2)
    predictions = logistic_predict(
        load_csv_points(spark, data_dir, "exams", EXAM_FIELDS), theta
    )
    return predictions.select("line_id", "probability", "prediction")


_CHIP_PRODUCTS_SQL = f"""
    SELECT line_id, v[3] AS y, flatten(list_transform(range(7), lambda total:
        list_transform(range(total + 1), lambda q: pow(v[1], total - q) * pow(v[2], q))
    )) AS features
    FROM ({csv_points_sql("chips", 3)})
"""

CHIP_CROSS_FEATURES_SQL = f"SELECT line_id, features FROM ({_CHIP_PRODUCTS_SQL})"


def chip_cross_features(
    spark: SparkSession, data_dir: str, degree: int = 6
) -> DataFrame:
    """Expand each chip's two test results into polynomial features up to ``degree``."""
    chips = load_csv_points(spark, data_dir, "chips", CHIP_FIELDS)
    return chips.select("line_id", cross_features("features", degree).alias("features"))


CHIP_SCORES_SQL = f"""
    SELECT
        line_id,
        1 / (1 + exp(-list_dot_product(features, theta))) AS probability,
        (probability >= 0.5)::INTEGER AS prediction
    FROM ({_CHIP_PRODUCTS_SQL}), ({theta_sql("chips")})
"""


def chip_scoring(
    spark: SparkSession, data_dir: str, model: str | None = None, degree: int = 6
) -> DataFrame:
    """Predict each chip's pass probability with a saved model of polynomial degree ``degree``."""
    chips = load_csv_points(spark, data_dir, "chips", CHIP_FIELDS)
    return predict_chips(chips, load_weights(spark, data_dir, model), degree)


LOGISTIC_COST_GRADIENT_SQL = f"""
    WITH scored AS (
        SELECT *, list_dot_product(features, theta) AS z
        FROM ({_CHIP_PRODUCTS_SQL}), ({theta_sql("chips")}) WHERE y IN (0, 1)
    )
    SELECT
        j AS dim,
        avg((1 / (1 + exp(-z)) - y) * features[j + 1]) + sign(j) * weight / count(*) AS gradient,
        avg(greatest(z, 0) - y * z + ln(1 + exp(-abs(z))))
            + sum(sign(j) * weight * weight) OVER () / (2 * count(*)) AS cost
    FROM scored, (SELECT j, weight FROM model_weights WHERE matrix = 'chips')
    GROUP BY j, weight
"""


def logistic_cost_gradient(
    spark: SparkSession, data_dir: str, lam: float = 1.0
) -> DataFrame:
    """Compute the saved chip model's regularized cost and gradient, one row per parameter."""
    theta = load_theta(load_weights(spark, data_dir), "chips", 27)
    chips = load_csv_points(spark, data_dir, "chips", CHIP_FIELDS).filter(
        F.col("target").isin(0, 1)
    )
    poly_features = chips.withColumn("features", cross_features("features", lowest=1))
    result = logistic_gradient(poly_features, theta, lam)
    return result.select(F.posexplode("gradient").alias("dim", "gradient"), "cost")
