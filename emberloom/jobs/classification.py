"""Classification jobs for headerless CSV files whose last field is a 0/1 label.

Every job quarantines malformed lines and reports their count.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from emberloom.functions.matrices import logistic
from emberloom.functions.vectors import cross_features
from emberloom.jobs.arguments import Lines
from emberloom.operators.forest import forest_fit, forest_predict
from emberloom.operators.logistic import logistic_fit, logistic_predict
from emberloom.operators.metrics import accuracy_pct
from emberloom.sources.parameters import (
    load_theta,
    create_parameter_table,
    read_parameters,
)
from emberloom.sources.points import (
    accepted,
    parse_labeled_points,
    validate_binary_target,
    write_points,
)
from emberloom.sources.runs import Run, start_run

EXAM_FIELDS = ("score1", "score2", "admitted")
CHIP_FIELDS = ("test1", "test2", "passed")
CLINIC_FIELDS = (*(f"measure{i}" for i in range(1, 9)), "diagnosis")


def _store_labelled_points(
    run: Run, lines: DataFrame, fields: Sequence[str], table_name: str = "lines"
) -> DataFrame:
    parsed = validate_binary_target(parse_labeled_points(lines, fields))
    return accepted(write_points(run, parsed, table_name))


def _fit_and_score(
    run: Run, model_name: str, points: DataFrame, num_features: int, lam: float
) -> tuple[np.ndarray, DataFrame]:
    theta, cost = logistic_fit(points, num_features, lam)
    run.write_table("model", create_parameter_table(run.spark, {model_name: theta}))
    scored = logistic_predict(points, theta).selectExpr(
        "line_id", "int(target)", "probability", "prediction"
    )
    run.report(final_cost=cost, train_accuracy_pct=accuracy_pct(scored, "target"))
    return theta, scored


def train_admissions(
    lines: Lines, output: str | None, score1: float = 45.0, score2: float = 85.0
) -> DataFrame:
    """Fit a logistic regression for admission on two exam scores, and score every applicant.

    Writes the model and reports its cost, accuracy and probability for ``(score1, score2)``.
    """
    with start_run(lines.sparkSession, output) as run:
        theta, scored = _fit_and_score(
            run, "exams", _store_labelled_points(run, lines, EXAM_FIELDS), 2, 0.0
        )
        run.report(example_probability=float(logistic(theta @ [1, score1, score2])))
    return scored.withColumnRenamed("target", "admitted")


def train_chip_test(
    lines: Lines, output: str | None, degree: int = 6, lam: float = 1.0
) -> DataFrame:
    """Fit a pass/fail logistic regression on polynomial features of two tests, and score each chip.

    Writes the model and reports its cost and accuracy.
    """
    num_features = degree * (degree + 3) // 2
    with start_run(lines.sparkSession, output) as run:
        chips = _store_labelled_points(run, lines, CHIP_FIELDS)
        expanded = chips.withColumn(
            "features", cross_features("features", degree, lowest=1)
        )
        _, scored = _fit_and_score(run, "chips", expanded, num_features, lam)
    return scored.withColumnRenamed("target", "passed")


def predict_chips(
    chips: DataFrame, parameters: DataFrame, degree: int = 6
) -> DataFrame:
    """Return ``(line_id, probability, prediction)`` rows; raise if the model's degree differs."""
    theta = load_theta(parameters, "chips", degree * (degree + 3) // 2)
    expanded = chips.withColumn(
        "features", cross_features("features", degree, lowest=1)
    )
    return logistic_predict(expanded, theta).select(
        "line_id", "probability", "prediction"
    )


def score_chips(
    lines: Lines, model: str, output: str | None, degree: int = 6
) -> DataFrame:
    """Predict pass/fail for each chip in a file with a saved model; label values are ignored."""
    with start_run(lines.sparkSession, output) as run:
        chips = accepted(write_points(run, parse_labeled_points(lines, CHIP_FIELDS)))
        scored = predict_chips(chips, read_parameters(run.spark, model), degree)
        return run.write_table("verdicts", scored)


def store_train_test(
    run: Run, train: DataFrame, test: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse and store the train and test sets and return their valid rows, ignoring test labels."""
    train_points = _store_labelled_points(run, train, fields, "train_lines")
    test_points = parse_labeled_points(test, fields, keep_label=False)
    return train_points, accepted(write_points(run, test_points, "test_lines"))


def classify_with_forest(
    train: Lines,
    test: Lines,
    output: str | None,
    fields: Sequence[str] = CLINIC_FIELDS,
    trees: int = 3,
    max_depth: int = 5,
) -> DataFrame:
    """Fit a random forest on the training file and write a prediction for each test line.

    The last field of a test line is ignored.
    """
    with start_run(train.sparkSession, output) as run:
        train_points, test_points = store_train_test(run, train, test, fields)
        scored = forest_predict(
            test_points, forest_fit(train_points, trees=trees, max_depth=max_depth)
        )
        return run.write_table(
            "predictions", scored.select("line_id", "features", "prediction")
        )
