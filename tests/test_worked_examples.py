"""Tests of results, reports and output tables against hand-computed values on synthetic data."""

from datetime import UTC, datetime

import numpy as np
import pytest

from emberloom.plans import (
    cells,
    classification,
    clustering,
    digits,
    films,
    flow,
    links,
    margins,
    pictures,
    readings,
    regression,
)
from emberloom.sources.parameters import load_theta
from tests.support import get_latest_run, records, rows
from tests.warehouse import write_warehouse


def _with_row_numbers(input_rows):
    return [(row_number, *row) for row_number, row in enumerate(input_rows)]


def _pad_with_zeros(*values, width=10):
    return [*values, *[0] * (width - len(values))]


def _make_sample_points():
    points = [
        ("flow", "train", [1], 4),
        ("flow", "train", [2], 7),
        ("flow", "test", [5], None),
    ]
    for dataset in "margins", "swirls":
        points += [(dataset, "train", [label, label], label) for label in (0, 1, 2)]
        points += [(dataset, "train", None, 1)]
    points += [
        ("blobs", "train", point, None) for point in ([2, 2], [4, 2], [5, 2], [9, 6])
    ]
    points += [("gauges", "train", [x, y], None) for x in (-1, 1) for y in (-1, 1)] * 5
    points += [("gauges", "train", [40, 40], None), ("gauges", "train", [1], None)]
    points += [("gauges", "val", [-1, -1.5], 0), ("gauges", "val", [30, 30], 1)]
    points += [("servers", "train", [level] * 11, None) for level in (-1, 0, 1)]
    return _with_row_numbers([*points, ("servers", "test", [2] * 11, None)])


def _weights():
    """Build weights so the neural network always predicts 3 and the linear models predict 7."""
    shapes = {"hidden": (25, 401), "output": (10, 26), "digit_classes": (10, 401)}
    nonzero_keys = {("output", 3, 0), ("digit_classes", 7, 0)}
    keys = (
        (name, i + 1, j) for name, shape in shapes.items() for i, j in np.ndindex(shape)
    )
    return [(*key, float(key in nonzero_keys)) for key in keys]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    exams = ["45,85,1"] * 3 + ["45,85,0", "0,85,0", "0,85,1", "45,0,0", "45,0,1"]
    houses = ["1,1,17", "3,1,21", "1,3,27", "3,3,31"]
    files = {"profit": ["0,1", "2,3"], "houses": houses, "exams": exams}
    puts = [
        ("personal", "hero", "new", 2),
        ("personal", "hero", "old", 1),
        ("other", "x", "y", 1),
    ]
    tables = {
        "sample_points": _make_sample_points(),
        "csv_lines": _with_row_numbers(
            (name, line) for name, lines in files.items() for line in lines
        ),
        "link_lines": _with_row_numbers([("1: 2 2",), ("3: 2 1",), ("8: 9",)]),
        "cell_puts": [
            ("r", *put, datetime(2025, 3, day, tzinfo=UTC), 1) for *put, day in puts
        ],
        "pictures": _with_row_numbers(
            [
                ("digits", 20, 20, [grey] * 400, digit)
                for grey, digit in ((0, 3), (51, 3), (102, 7))
            ]
            + [("photos", 5, 6, [0, 0, 0, 9, 0, 0, 0, 9, 0] * 10, None)]
            + [("photos", 2, 2, [1], None)]
        ),
        "model_weights": _weights(),
        "embeddings": [(1, [1] * 64, 4), (2, [2] * 64, 4), (3, [9] * 64, None)],
        "films": [(1, " One ", _pad_with_zeros(1, 2)), (2, "Two", None)],
        "viewers": [(5, _pad_with_zeros(3, 1))],
        "film_ratings": [
            (5, 1, 3, False),
            (5, 1, 3, False),
            (6, 1, 4, True),
            (5, 2, 0, False),
        ],
    }
    return write_warehouse(tmp_path_factory.mktemp("tiny"), tables)


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        (links.component_summary, [(1, 3, 4, 1, 2), (8, 2, 1, 1, 9)]),
        (
            cells.cell_scan_rows,
            [("r", [{"qualifier": "hero", "cell_value": "new"}], [])],
        ),
        (flow.ridge_cost_gradient, [(2, 5.0, 5.25, -3.0, -4.5)]),
        (clustering.label_centroids, [(4, [1.5] * 64)]),
        (films.film_means, [(1, "One", 2, 3.5), (2, "Two", 0, None)]),
        (films.factor_cost, [(1, 2.0, 13.25)]),
        (
            films.factor_gradient,
            [
                ("film", 1, _pad_with_zeros(7.5, 5)),
                ("user", 5, _pad_with_zeros(6.5, 5.5)),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_plan_results(spark, tiny, plan, expected):
    assert rows(plan(spark, tiny)) == expected


def test_cost_surface_and_accuracy(spark, tiny):
    corner_costs = [
        row[-1] for row in rows(regression.profit_cost_surface(spark, tiny, side=2))
    ]
    assert corner_costs == pytest.approx([86.5, 36.5, 26.5, 76.5])
    network_metrics, linear_metrics = (
        row[1:] for row in rows(digits.digit_model_accuracy(spark, tiny))
    )
    assert network_metrics + linear_metrics == pytest.approx(
        (3, 2, 200 / 3, 1 / 3, 3, 1, 100 / 3, 2 / 3)
    )


@pytest.mark.parametrize(
    ("plan", "expected"),
    [
        (flow.flow_polynomial_regression, {"unusable_points": 1}),
        (margins.linear_svm, {"unusable_points": 2}),
        (margins.gaussian_svm, {"unusable_points": 2}),
        (
            readings.detect_anomalies,
            {"unusable_points": 1, "outliers": dict(gauges=1, servers=0)},
        ),
        (pictures.photo_compression, {"unusable_photos": 1}),
        (
            classification.admission_classifier,
            {"example_probability": pytest.approx(0.75)},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reported_metrics(spark, tiny, output, plan, expected):
    plan(spark, tiny, output)
    metrics = get_latest_run(spark, output).figures
    assert {name: metrics[name] for name in expected} == expected


def test_centroids_are_written_for_every_iteration(spark, tiny, output):
    clustering.kmeans_from_centroids(spark, tiny, output)
    converged_centroids = list(enumerate([[3, 2], [5, 2], [9, 6]], 1))
    expected = [
        (iteration, *centroid)
        for iteration in range(1, 11)
        for centroid in converged_centroids
    ]
    assert rows(get_latest_run(spark, output).read_table("centroids")) == expected


def test_pixel_statistics_are_written(spark, tiny, output):
    digits.standardize_features(spark, tiny, output)
    expected = np.array([(dim, 0.2, 0.2) for dim in range(1, 401)])
    assert np.array(
        rows(get_latest_run(spark, output).read_table("scaling"))
    ) == pytest.approx(expected)


def test_house_models_are_written_with_their_scaling_and_costs(spark, tiny, output):
    regression.house_price_regression(spark, tiny, output)
    run = get_latest_run(spark, output)
    stddev = (4 / 3) ** 0.5
    models_df = run.read_table("model")
    assert load_theta(models_df, "houses") == pytest.approx([10, 2, 5])
    assert load_theta(models_df, "scaled_houses") == pytest.approx(
        [24, 2 * stddev, 5 * stddev]
    )
    assert rows(run.read_table("scaling")) == [
        pytest.approx((dim, 2, stddev)) for dim in (1, 2)
    ]
    costs = sorted(
        (row["cost"] for row in records(run.read_table("costs"))), reverse=True
    )
    assert len(costs) == 50 and costs[0] == pytest.approx((9.6**2 + 29 * 0.55**2) / 2)


def test_palette_has_sixteen_entries_for_three_colour_input(spark, tiny, output):
    assert pictures.pixel_colour_map(spark, tiny, output).count() == 30
    assert get_latest_run(spark, output).rows["model"] == 16 * 3


def test_stored_polynomials_and_components_score_new_rows(spark, tiny, output):
    flow.flow_polynomial_regression(spark, tiny, output, degree=1)
    scored_df = flow.stored_polynomial_scoring(
        spark, tiny, get_latest_run(spark, output).path("model")
    )
    assert [prediction for *_, prediction in rows(scored_df)] == pytest.approx(
        [4, 7, 16]
    )
    ((_, z, reconstruction_error),) = rows(
        readings.held_out_projections(spark, tiny, k=1)
    )
    assert (*z, reconstruction_error) == pytest.approx((2 * 11**0.5, 0))


def test_trained_factors_recommend_to_existing_and_new_users(spark, tiny, output):
    actual = records(films.trained_recommendations(spark, tiny, output, lam=0.1))
    run = get_latest_run(spark, output)
    (film,), users = records(run.read_table("films")), records(run.read_table("users"))
    scores = {
        user["user_id"]: 3.5 + np.dot(user["factors"], film["factors"])
        for user in users
    }
    assert {row["user_id"]: row["score"] for row in actual} == pytest.approx(scores)
    assert scores[5] < 3.2 and scores[6] > 3.8
    (new_user_row,) = records(
        films.new_user_recommendations(spark, tiny, lam=0.1, model=run.location)
    )
    assert new_user_row["score"] == pytest.approx(scores[6], abs=0.02)
