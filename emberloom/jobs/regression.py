"""Linear regression jobs for headerless CSV files whose last field is the target.

Every job retains malformed lines in its ``lines`` table and reports their count.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from emberloom.jobs.arguments import Lines
from emberloom.operators.descent import (
    gradient_descent,
    gradient_descent_until_converged,
)
from emberloom.operators.regression import least_squares, linear_predict
from emberloom.sources.parameters import create_parameter_table
from emberloom.sources.points import accepted, parse_labeled_points, write_points
from emberloom.sources.runs import start_run
from emberloom.sources.tables import create_small_df

PROFIT_FIELDS = ("town_size", "profit")
HOUSE_FIELDS = ("area", "bedrooms", "price")
HARVEST_FIELDS = ("measure1", "measure2", "measure3", "yield")

# Values in profit files are expressed in multiples of this unit.
PROFIT_UNIT = 10_000


def fit_profit(
    lines: Lines,
    output: str | None,
    alpha: float = 0.01,
    steps: int = 1500,
    small_town: float = 3.5,
    large_town: float = 7.0,
) -> DataFrame:
    """Regress profit on town size using gradient descent, and predict profit for two towns.

    Writes the model and the per-step cost history.
    """
    spark, rows = lines.sparkSession, []
    with start_run(spark, output) as run:
        valid_df = accepted(
            write_points(run, parse_labeled_points(lines, PROFIT_FIELDS))
        )
        if summary := least_squares(valid_df, 1):
            descent = gradient_descent(summary, alpha, steps)
            run.write_table("costs", descent.history(spark))
            run.write_table(
                "model", create_parameter_table(spark, {"profit": descent.theta})
            )
            profits = (
                np.array([[1, small_town], [1, large_town]])
                @ descent.theta
                * PROFIT_UNIT
            )
            rows = [
                (*descent.theta, summary.cost(np.zeros(2)), descent.costs[-1], *profits)
            ]
    schema = (
        "theta0 double, theta1 double, initial_cost double, final_cost double, "
        "profit_small double, profit_large double"
    )
    return create_small_df(spark, schema, rows)


def fit_house_prices(
    lines: Lines,
    output: str | None,
    alpha: float = 0.6,
    steps: int = 50,
    area: float = 1650.0,
    bedrooms: float = 3.0,
) -> DataFrame:
    """Fit two house price models and predict the price of one house with each.

    One uses gradient descent on scaled features and the other closed-form least squares.
    Writes both models, the scaling parameters and the per-step cost history.
    """
    spark, rows = lines.sparkSession, []
    with start_run(spark, output) as run:
        valid_df = accepted(
            write_points(run, parse_labeled_points(lines, HOUSE_FIELDS))
        )
        summary = least_squares(valid_df, 2)
        if summary and summary.count > 1:
            scaling = summary.scaling()
            ols_theta = summary.fit()
            features = np.array([area, bedrooms])
            descent = gradient_descent(summary.scaled(scaling), alpha, steps)
            models = {"houses": ols_theta, "scaled_houses": descent.theta}
            run.write_table("model", create_parameter_table(spark, models))
            run.write_table("scaling", scaling.to_table(spark))
            run.write_table("costs", descent.history(spark))
            descent_price = descent.theta @ [1, *scaling.apply(features)]
            rows = [
                ("descent", *descent.theta, descent.costs[-1], descent_price),
                (
                    "least_squares",
                    *ols_theta,
                    summary.cost(ols_theta),
                    ols_theta @ [1, *features],
                ),
            ]
    schema = "method string, theta0 double, theta1 double, theta2 double, cost double, price double"
    return create_small_df(spark, schema, rows)


def fit_until_flat(
    lines: Lines,
    output: str | None,
    fields: Sequence[str] = HARVEST_FIELDS,
    alpha: float = 0.000005,
    tolerance: float = 0.0001,
    max_steps: int = 1_000_000,
) -> DataFrame:
    """Run gradient descent on unscaled features until the cost converges, and write fitted values.

    Returns ``(dim, theta, cost, step_count)``. Fails if the cost becomes non-finite.
    """
    spark, rows = lines.sparkSession, []
    with start_run(spark, output) as run:
        valid_df = accepted(write_points(run, parse_labeled_points(lines, fields)))
        if summary := least_squares(valid_df, len(fields) - 1):
            descent = gradient_descent_until_converged(
                summary, alpha, tolerance, max_steps
            )
            run.write_table(
                "fitted", linear_predict(valid_df, descent.theta).drop("features")
            )
            final_stats = descent.costs[-1], len(descent.costs)
            rows = [
                (dim, theta, *final_stats) for dim, theta in enumerate(descent.theta)
            ]
    return create_small_df(
        spark, "dim int, theta double, cost double, step_count bigint", rows
    )
