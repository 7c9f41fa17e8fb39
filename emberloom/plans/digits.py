"""Handwritten digit recognition on the ``pictures`` table. Class 10 represents the digit 0."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.matrices import affine
from emberloom.operators.batches import map_features
from emberloom.operators.logistic import (
    best_class,
    one_vs_rest_fit,
    one_vs_rest_predict,
)
from emberloom.operators.metrics import accuracy, accuracy_pct
from emberloom.operators.network import (
    Network,
    network_fit,
    network_loss,
    network_predict,
)
from emberloom.operators.photos import FULL_INTENSITY
from emberloom.operators.sampling import sample_rows
from emberloom.operators.scaling import apply_scaling, fit_scaling
from emberloom.plans.inputs import album, has_pixel_values, load_weights, theta_sql
from emberloom.sources.parameters import load_matrices, create_parameter_table
from emberloom.sources.runs import Run, start_run
from emberloom.sources.tables import create_small_df

PIXELS = 400
CLASSES = 10

_DIGITS_SQL = """
    SELECT picture_id, digit, list_transform(pixels, lambda pixel: pixel / 255) AS x
    FROM pictures WHERE album = 'digits' AND len(pixels) = 400 AND list_count(pixels) = 400
"""

_NETWORK_SQL = f"""
    digits AS MATERIALIZED ({_DIGITS_SQL}),
    hidden AS (
        SELECT picture_id, digit,
            [1.0] || list(1 / (1 + exp(-list_dot_product([1.0] || x, theta))) ORDER BY i) AS a
        FROM digits, ({theta_sql("hidden")}) GROUP BY picture_id, digit
    ),
    outputs AS (
        SELECT *, list_dot_product(a, theta) AS z, 1 / (1 + exp(-z)) AS h, (i = digit)::INTEGER AS y
        FROM hidden, ({theta_sql("output")})
    )
"""


def _load_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_images = album(spark, data_dir, "digits").filter(has_pixel_values(PIXELS))
    return valid_images.select("picture_id", "digit", F.col("pixels").alias("features"))


def _is_labelled() -> Column:
    return F.col("digit").between(1, CLASSES)


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _load_digits(spark, data_dir)
        .filter(_is_labelled())
        .selectExpr("features", "digit AS target")
    )


def _load_network(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> Network:
    return Network.load(load_weights(spark, data_dir, model), PIXELS, CLASSES)


def _load_thetas(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> np.ndarray:
    shapes = {"digit_classes": (CLASSES, PIXELS + 1)}
    return load_matrices(load_weights(spark, data_dir, model), shapes)[0]


def _store_predictions(run: Run, data_dir: str, predictions: DataFrame) -> DataFrame:
    """Write predictions for all valid images and report accuracy and the invalid image count."""
    saved_predictions = run.write_table("predictions", predictions)
    run.report(
        unusable_pictures=album(run.spark, data_dir, "digits").count()
        - run.rows["predictions"],
        accuracy_pct=accuracy_pct(saved_predictions.filter(_is_labelled()), "digit"),
    )
    return saved_predictions


def digit_sample(
    spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0
) -> DataFrame:
    """Randomly sample ``n`` digit images without replacement, for inspection."""
    images = album(spark, data_dir, "digits").select("picture_id", "digit")
    return sample_rows(images, ["picture_id"], n, seed)


STANDARDIZED_DIGITS_SQL = f"""
    SELECT picture_id, list(z ORDER BY dim) AS z
    FROM (
        SELECT picture_id, dim, if(
            min(value) OVER pixel < max(value) OVER pixel,
            (value - avg(value) OVER pixel) / stddev_samp(value) OVER pixel,
            0
        ) AS z
        FROM (
            SELECT picture_id, generate_subscripts(x, 1) AS dim, unnest(x) AS value
            FROM ({_DIGITS_SQL})
        )
        WINDOW pixel AS (PARTITION BY dim)
    )
    GROUP BY picture_id
"""


def standardize_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize each pixel feature to zero mean and unit variance, and write the statistics."""
    digits = _load_digits(spark, data_dir).drop("digit")
    with start_run(spark, output) as run:
        scaling = fit_scaling(digits, FULL_INTENSITY)
        if scaling is None:
            return create_small_df(spark, "picture_id bigint, z array<double>")
        run.write_table("scaling", scaling.to_table(spark))
    return apply_scaling(digits, scaling, FULL_INTENSITY).toDF("picture_id", "z")


def digit_one_vs_rest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = 0.1,
    max_iter: int = 50,
) -> DataFrame:
    """Train and save one-vs-rest logistic regression models, then classify every image."""
    with start_run(spark, output) as run:
        examples = _examples(spark, data_dir)
        thetas, costs = one_vs_rest_fit(
            examples, PIXELS, CLASSES, lam, max_iter, FULL_INTENSITY
        )
        run.report(costs=costs, converged=len(costs) < max_iter)
        run.write_table(
            "model", create_parameter_table(spark, {"digit_classes": thetas})
        )
        predictions = one_vs_rest_predict(
            _load_digits(spark, data_dir), thetas, FULL_INTENSITY
        )
        return _store_predictions(run, data_dir, predictions.drop("margin"))


ONE_VS_REST_SCORES_SQL = f"""
    WITH digits AS MATERIALIZED ({_DIGITS_SQL})
    SELECT picture_id, i AS prediction, list_dot_product([1.0] || x, theta) AS margin
    FROM digits, ({theta_sql("digit_classes")})
    QUALIFY row_number() OVER (PARTITION BY picture_id ORDER BY margin DESC, i) = 1
"""


def digit_one_vs_rest_scoring(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Classify every image with the ten saved one-vs-rest models."""
    digits = _load_digits(spark, data_dir).drop("digit")
    return one_vs_rest_predict(
        digits, _load_thetas(spark, data_dir, model), FULL_INTENSITY
    )


def digit_network_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hidden_units: int = 25,
    lam: float = 1.0,
    max_iter: int = 400,
) -> DataFrame:
    """Train and save a neural network with one hidden layer, then classify every image."""
    with start_run(spark, output) as run:
        examples = _examples(spark, data_dir)
        network, costs = network_fit(
            examples, PIXELS, CLASSES, hidden_units, lam, max_iter, FULL_INTENSITY
        )
        run.write_table("model", create_parameter_table(spark, network._asdict()))
        run.report(costs=costs, converged=len(costs) < max_iter)
        predictions = network_predict(
            _load_digits(spark, data_dir), network, FULL_INTENSITY
        )
        return _store_predictions(run, data_dir, predictions.drop("activation"))


NETWORK_SCORES_SQL = f"""
    WITH {_NETWORK_SQL}
    SELECT picture_id, i AS prediction, h AS activation FROM outputs
    QUALIFY row_number() OVER (PARTITION BY picture_id ORDER BY h DESC, i) = 1
"""


def digit_network_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Classify every image with the saved network and report its accuracy."""
    with start_run(spark, output) as run:
        network = _load_network(spark, data_dir, model)
        predictions = network_predict(
            _load_digits(spark, data_dir), network, FULL_INTENSITY
        )
        return _store_predictions(run, data_dir, predictions.drop("outputs")).drop(
            "digit"
        )


NETWORK_COST_SQL = f"""
    WITH {_NETWORK_SQL}
    SELECT lam, examples, (loss + lam * squares / 2) / examples AS cost
    FROM (
        SELECT
            count(DISTINCT picture_id) AS examples,
            sum(greatest(z, 0) - y * z + ln(1 + exp(-abs(z)))) AS loss
        FROM outputs WHERE digit BETWEEN 1 AND 10
    ), (
        SELECT sum(weight * weight) AS squares
        FROM model_weights WHERE matrix IN ('hidden', 'output') AND j > 0
    ), (VALUES (0), (1), (3)) AS penalties(lam)
    WHERE examples > 0
"""


def digit_network_cost(
    spark: SparkSession, data_dir: str, penalties: Sequence[int] = (0, 1, 3)
) -> DataFrame:
    """Compute the saved network's cost on the labelled images for each regularization strength."""
    loss = network_loss(
        _examples(spark, data_dir), _load_network(spark, data_dir), FULL_INTENSITY
    )
    rows = [(lam, loss.examples, loss.cost(lam)) for lam in penalties] if loss else []
    return create_small_df(spark, "lam int, examples bigint, cost double", rows)


NETWORK_GRADIENT_SQL = f"""
    WITH {_NETWORK_SQL},
    unit_terms AS (
        SELECT picture_id, i, j,
            (h - y) * a[j + 1] AS term,
            term * theta[j + 1] * (1 - a[j + 1]) AS back
        FROM outputs, range(26) AS units(j) WHERE digit BETWEEN 1 AND 10
    ),
    sums AS (
        SELECT 'output' AS matrix, i, j, sum(term) AS total FROM unit_terms GROUP BY ALL
        UNION ALL
        SELECT 'hidden', unit, j, sum(error * value)
        FROM (SELECT picture_id, j AS unit, sum(back) AS error FROM unit_terms GROUP BY ALL)
        JOIN (
            SELECT picture_id, unnest(range(401)) AS j, unnest([1.0] || x) AS value FROM digits
        ) USING (picture_id)
        GROUP BY ALL
    )
    SELECT matrix, i, j,
        (total + sign(j) * weight) / (SELECT count(DISTINCT picture_id) FROM unit_terms) AS gradient
    FROM model_weights JOIN sums USING (matrix, i, j)
"""


def digit_network_gradient(
    spark: SparkSession, data_dir: str, lam: float = 1.0
) -> DataFrame:
    """Compute the gradient of the saved network's regularized cost with respect to its weights."""
    loss = network_loss(
        _examples(spark, data_dir), _load_network(spark, data_dir), FULL_INTENSITY
    )
    if loss is None:
        return create_small_df(spark, "matrix string, i int, j int, gradient double")
    gradients = create_parameter_table(spark, loss.gradient(lam)._asdict())
    return gradients.withColumnRenamed("weight", "gradient")


MODEL_ACCURACY_SQL = f"""
    SELECT
        model,
        count(*) AS examples,
        count(*) FILTER (prediction = digit) AS correct,
        100 * correct / examples AS accuracy_pct,
        1 - correct / examples AS error_rate
    FROM (
        SELECT 'network' AS model, picture_id, prediction FROM ({NETWORK_SCORES_SQL})
        UNION ALL
        SELECT 'one_vs_rest', picture_id, prediction FROM ({ONE_VS_REST_SCORES_SQL})
    )
    JOIN pictures USING (picture_id)
    WHERE digit BETWEEN 1 AND 10 GROUP BY model
"""


def digit_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the saved network and one-vs-rest models in a single pass."""
    network = _load_network(spark, data_dir)
    thetas = _load_thetas(spark, data_dir)

    def predict(inputs: np.ndarray) -> list[np.ndarray]:
        return [
            best_class(scores)[0]
            for scores in (network.outputs(inputs), affine(inputs, thetas))
        ]

    schema = "network int, one_vs_rest int"
    predictions = map_features(
        _examples(spark, data_dir), predict, schema, FULL_INTENSITY
    )
    return accuracy(
        predictions.unpivot("target", None, "model", "prediction"), "target", ["model"]
    )
