"""Linear regression on the numeric CSV files in the ``csv_lines`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.jobs.classification import CHIP_FIELDS, CLINIC_FIELDS, EXAM_FIELDS
from emberloom.jobs.regression import (
    HARVEST_FIELDS,
    HOUSE_FIELDS,
    PROFIT_FIELDS,
    fit_house_prices,
    fit_profit,
    fit_until_flat,
)
from emberloom.operators.descent import gradient_descent
from emberloom.operators.regression import cost_surface, least_squares, linear_predict
from emberloom.plans.inputs import (
    load_csv_lines,
    csv_numbers_sql,
    load_csv_points,
    csv_points_sql,
    load_weights,
    theta_sql,
)
from emberloom.sources.parameters import load_theta
from emberloom.sources.points import parse_labeled_files, write_points
from emberloom.sources.runs import start_run
from emberloom.sources.tables import load_table, create_small_df

LABELED_FILES = {
    "profit": PROFIT_FIELDS,
    "houses": HOUSE_FIELDS,
    "exams": EXAM_FIELDS,
    "chips": CHIP_FIELDS,
    "harvest": HARVEST_FIELDS,
    "clinic_train": CLINIC_FIELDS,
    "clinic_test": CLINIC_FIELDS,
}

LABELED_POINTS_SQL = f"""
    SELECT
        line_id,
        file_name,
        CASE
            WHEN regexp_full_match(coalesce(line, ''), ' *') THEN 'blank'
            WHEN len(v) <> fields THEN 'field_count'
            WHEN list_count(v) < fields THEN 'bad_number'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN v[:-2] END AS features,
        CASE WHEN status = 'ok' THEN v[-1] END AS target
    FROM ({csv_numbers_sql()})
    JOIN (VALUES
        ('profit', 2), ('houses', 3), ('exams', 3), ('chips', 3), ('harvest', 4),
        ('clinic_train', 9), ('clinic_test', 9)
    ) AS layouts(file_name, fields) USING (file_name)
"""


def labeled_points_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate labelled CSVs and write valid and rejected rows separately, partitioned by file."""
    parsed = parse_labeled_files(
        load_table(spark, data_dir, "csv_lines"), LABELED_FILES
    )
    with start_run(spark, output) as run:
        return write_points(run, parsed, partition_by=["file_name"]).drop(
            "line", "verdict"
        )


def profit_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress profit on town size using gradient descent, and predict profit for two towns."""
    return fit_profit(load_csv_lines(spark, data_dir, "profit"), output)


def house_price_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit gradient descent and least squares models, and predict one house's price with each."""
    return fit_house_prices(load_csv_lines(spark, data_dir, "houses"), output)


def fit_yield_until_convergence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress yield on unscaled features, running gradient descent until the cost converges."""
    return fit_until_flat(load_csv_lines(spark, data_dir, "harvest"), output)


HOUSE_PRICE_SCORES_SQL = f"""
    SELECT
        line_id,
        theta[1] + theta[2] * v[1] + theta[3] * v[2] AS prediction,
        prediction - v[3] AS residual
    FROM ({csv_points_sql("houses", 3)}), ({theta_sql("houses")})
"""


def house_price_scoring(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return the stored model's price prediction and residual (prediction - target) per house."""
    theta = load_theta(load_weights(spark, data_dir, model), "houses", 2)
    predictions = linear_predict(
        load_csv_points(spark, data_dir, "houses", HOUSE_FIELDS), theta
    )
    return predictions.selectExpr(
        "line_id", "prediction", "prediction - target AS residual"
    )


def fit_ridge(
    spark: SparkSession, data_dir: str, penalties: Sequence[int] = (0, 1, 10)
) -> DataFrame:
    """Regress yield on unscaled features for each L2 penalty; return ``(lam, dim, theta)`` rows."""
    summary = least_squares(
        load_csv_points(spark, data_dir, "harvest", HARVEST_FIELDS), 3
    )
    fits = {lam: summary.fit(lam) for lam in penalties} if summary else {}
    rows = [
        (lam, dim, value)
        for lam, theta in fits.items()
        for dim, value in enumerate(theta)
    ]
    return create_small_df(spark, "lam int, dim int, theta double", rows)


PROFIT_COST_SURFACE_SQL = f"""
    SELECT i, j, theta0, theta1, avg(pow(theta0 + theta1 * v[1] - v[2], 2)) / 2 AS cost
    FROM
        (SELECT range::INTEGER AS i, -10 + 20 * i / 99 AS theta0 FROM range(100)),
        (SELECT range::INTEGER AS j, -1 + 5 * j / 99 AS theta1 FROM range(100)),
        ({csv_points_sql("profit", 2)})
    GROUP BY ALL
"""


def profit_cost_surface(
    spark: SparkSession, data_dir: str, side: int = 100
) -> DataFrame:
    """Evaluate the cost function on a grid of intercepts in [-10, 10] and slopes in [-1, 4]."""
    summary = least_squares(
        load_csv_points(spark, data_dir, "profit", PROFIT_FIELDS), 1
    )
    if summary is None:
        return create_small_df(
            spark, "i int, j int, theta0 double, theta1 double, cost double"
        )
    cells = spark.range(side**2).selectExpr(
        f"int(id div {side}) AS i", f"int(id % {side}) AS j"
    )
    grid = cells.withColumns(
        {
            "theta0": -10 + 20 * F.col("i") / (side - 1),
            "theta1": -1 + 5 * F.col("j") / (side - 1),
        }
    )
    return cost_surface(summary, grid, "theta0", "theta1")


def learning_rate_histories(
    spark: SparkSession,
    data_dir: str,
    learning_rates: Sequence[float] = (0.01, 0.03, 0.1, 0.3, 0.6),
    steps: int = 50,
) -> DataFrame:
    """Return the gradient descent cost history on scaled house data for each learning rate."""
    summary = least_squares(load_csv_points(spark, data_dir, "houses", HOUSE_FIELDS), 2)
    rows = []
    if summary and summary.count > 1:
        scaled = summary.scaled(summary.scaling())
        for alpha_index, alpha in enumerate(learning_rates, 1):
            costs = gradient_descent(scaled, alpha, steps).costs
            rows += [
                (alpha_index, step, alpha, cost) for step, cost in enumerate(costs, 1)
            ]
    return create_small_df(
        spark, "alpha_no int, step int, alpha double, cost double", rows
    )
