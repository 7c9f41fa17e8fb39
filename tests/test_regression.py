"""Check linear models against NumPy reference implementations run on the full dataset."""

import numpy as np
import pytest

from emberloom.functions.matrices import with_intercept
from emberloom.operators.curves import PENALTIES, line_learning_curve
from emberloom.operators.descent import (
    DivergenceError,
    gradient_descent_until_converged,
)
from emberloom.operators.polynomial import PolynomialModel
from emberloom.operators.regression import least_squares, linear_predict
from emberloom.plans import flow, regression
from emberloom.plans.inputs import csv_points_sql, sample_points_sql
from tests.support import (
    columns,
    get_latest_run,
    create_points_df,
    records,
    rows,
    fetch_sql_columns,
)


def _load_csv(data_dir, file_name, num_fields):
    _, values = fetch_sql_columns(csv_points_sql(file_name, num_fields), data_dir)
    return values[:, :-1], values[:, -1]


def _compute_cost(features, targets, theta):
    return np.mean((with_intercept(features) @ theta - targets) ** 2) / 2


def _iter_descent_steps(features, targets, alpha):
    design = with_intercept(features)
    theta = np.zeros(features.shape[1] + 1)
    while True:
        theta = theta - alpha * design.T @ (design @ theta - targets) / len(targets)
        yield theta, _compute_cost(features, targets, theta)


def _run_gradient_descent(features, targets, alpha, num_steps):
    steps = _iter_descent_steps(features, targets, alpha)
    thetas, costs = zip(*(next(steps) for _ in range(num_steps)))
    return thetas[-1], list(costs)


def _solve_ridge(features, targets, lam):
    num_features = features.shape[1]
    design = np.vstack(
        [with_intercept(features), np.sqrt(lam) * np.eye(num_features + 1)[1:]]
    )
    return np.linalg.lstsq(design, np.r_[targets, np.zeros(num_features)])[0]


def _standardize(features, reference):
    return (features - reference.mean(axis=0)) / reference.std(axis=0, ddof=1)


def test_profit_gradient_descent_matches_numpy(spark, data_dir, output):
    features, targets = _load_csv(data_dir, "profit", 2)
    theta, costs = _run_gradient_descent(features, targets, 0.01, 1500)
    profits = with_intercept([3.5, 7]) @ theta * 10_000
    expected = (*theta, np.mean(targets**2) / 2, costs[-1], *profits)
    assert rows(regression.profit_regression(spark, data_dir, output)) == [
        pytest.approx(expected, 1e-9)
    ]
    history = columns(get_latest_run(spark, output).read_table("costs"), "step")
    assert history["cost"] == pytest.approx(costs, 1e-9)


def test_house_price_gradient_descent_and_least_squares_match_numpy(spark, data_dir):
    features, targets = _load_csv(data_dir, "houses", 3)
    theta, costs = _run_gradient_descent(
        _standardize(features, features), targets, 0.6, 50
    )
    ols_theta = _solve_ridge(features, targets, 0)
    house = np.array([1650, 3])
    actual = {
        method: values
        for method, *values in rows(regression.house_price_regression(spark, data_dir))
    }
    expected_descent = [*theta, costs[-1], theta @ [1, *_standardize(house, features)]]
    expected_ols = [
        *ols_theta,
        _compute_cost(features, targets, ols_theta),
        ols_theta @ [1, *house],
    ]
    assert actual == {
        "descent": pytest.approx(expected_descent, 1e-9),
        "least_squares": pytest.approx(expected_ols, 1e-9),
    }


def test_learning_rate_histories(spark, data_dir):
    features, targets = _load_csv(data_dir, "houses", 3)
    scaled = _standardize(features, features)
    expected = [
        _run_gradient_descent(scaled, targets, alpha, 50)[1]
        for alpha in (0.01, 0.03, 0.1, 0.3, 0.6)
    ]
    actual = columns(
        regression.learning_rate_histories(spark, data_dir), "alpha_no", "step"
    )
    assert actual["cost"] == pytest.approx(np.ravel(expected), 1e-9)


def test_gradient_descent_stops_on_convergence(spark, data_dir, output):
    features, targets = _load_csv(data_dir, "harvest", 4)
    previous_cost = np.inf
    for step, (theta, cost) in enumerate(
        _iter_descent_steps(features, targets, 0.000005), 1
    ):
        if abs(previous_cost - cost) <= 0.0001:
            expected = [
                pytest.approx((*entry, cost, step), 1e-9) for entry in enumerate(theta)
            ]
            break
        previous_cost = cost
    assert (
        rows(regression.fit_yield_until_convergence(spark, data_dir, output))
        == expected
    )
    assert get_latest_run(spark, output).rows["fitted"] == len(targets)


def test_long_gradient_descent_matches_numpy_and_stops_at_max_steps(spark):
    features = np.array([[1.0], [2.0], [4.0]])
    targets = np.array([30.0, 10.0, 70.0])
    summary = least_squares(create_points_df(spark, features, targets), 1)
    result = gradient_descent_until_converged(
        summary, 1e-5, tolerance=0, max_steps=25_000
    )
    theta, costs = _run_gradient_descent(features, targets, 1e-5, 25_000)
    assert result.theta == pytest.approx(theta, 1e-9)
    assert result.costs == pytest.approx(costs, 1e-9)
    with pytest.raises(DivergenceError, match="not finite"):
        gradient_descent_until_converged(summary, 1.0)


def test_ridge_fit(spark, data_dir):
    features, targets = _load_csv(data_dir, "harvest", 4)
    actual = columns(regression.fit_ridge(spark, data_dir), "lam", "dim")["theta"]
    assert actual == pytest.approx(
        np.ravel([_solve_ridge(features, targets, lam) for lam in (0, 1, 10)]), 1e-9
    )


@pytest.mark.parametrize(
    "features",
    [
        [[3, 1000]],
        [[1, 5], [2, 5], [4, 5]],
        [[1, 2], [2, 4], [7, 14]],
        [[0, 1], [0, 2], [0, 4]],
    ],
    ids=["one_row", "constant", "collinear", "zeros"],
)
def test_rank_deficient_fit_returns_minimum_norm_solution(spark, features):
    features = np.array(features, dtype=float)
    targets = np.arange(1.0, len(features) + 1) ** 2
    theta = least_squares(create_points_df(spark, features, targets), 2).fit()
    assert theta == pytest.approx(_solve_ridge(features, targets, 0), abs=1e-10)


def test_linear_predict_handles_high_dimensional_features(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5, 200))
    theta = rng.normal(size=201)
    actual = columns(linear_predict(create_points_df(spark, features), theta), "id")[
        "prediction"
    ]
    assert actual == pytest.approx(with_intercept(features) @ theta)


def test_line_learning_curve_uses_minimum_norm_solution_for_constant_x(spark):
    x = np.array([[0.1], [0.1], [0.1], [0.7], [2.0]])
    y = np.array([1.0, 2.0, 6.0, 3.0, 5.0])
    val_summary = least_squares(create_points_df(spark, x + 1, y), 1)
    expected = []
    for size in range(1, 6):
        theta = _solve_ridge(x[:size], y[:size], 0)
        errors = _compute_cost(x[:size], y[:size], theta), _compute_cost(
            x + 1, y, theta
        )
        expected.append(pytest.approx((size, *errors), abs=1e-10))
    assert (
        rows(line_learning_curve(create_points_df(spark, x, y), val_summary, "id"))
        == expected
    )
    assert {
        row[2]
        for row in rows(line_learning_curve(create_points_df(spark, x, y), None, "id"))
    } == {None}


@pytest.fixture
def splits(data_dir):
    """Return standardized polynomial features and targets for each split, ordered by point ID."""
    points_sql = (
        f"SELECT point_id, split, features, target FROM ({sample_points_sql(flow=1)})"
    )
    _, split, levels, targets = fetch_sql_columns(
        f"{points_sql} WHERE isfinite(target)", data_dir
    )
    poly_features = levels ** np.arange(1, 9)
    scaled = _standardize(poly_features, poly_features[split == "train"])
    masks = {name: split == name for name in ("train", "val", "test")} | {
        "held_out": split != "train"
    }
    return {name: (scaled[mask], targets[mask]) for name, mask in masks.items()}


def test_polynomial_predictions_and_saved_model_match_numpy(
    spark, data_dir, splits, output
):
    theta = _solve_ridge(*splits["train"], 0)
    actual = columns(
        flow.flow_polynomial_regression(spark, data_dir, output), "point_id"
    )
    expected = with_intercept(splits["held_out"][0]) @ theta
    assert actual["prediction"] == pytest.approx(expected, abs=1e-9)
    saved_model = PolynomialModel.from_table(
        get_latest_run(spark, output).read_table("model")
    )
    assert saved_model.theta == pytest.approx(theta)


def test_polynomial_learning_curve(spark, data_dir, splits):
    features, targets = splits["train"]
    expected = []
    for size in [
        *(2**power for power in range(5, 30) if 2**power < len(targets)),
        len(targets),
    ]:
        train_subset = features[:size], targets[:size]
        theta = _solve_ridge(*train_subset, 0)
        expected.append(
            pytest.approx(
                (
                    size,
                    _compute_cost(*train_subset, theta),
                    _compute_cost(*splits["val"], theta),
                ),
                1e-8,
            )
        )
    assert rows(flow.polynomial_learning_curve(spark, data_dir)) == expected


def test_validation_curve_and_model_selection(spark, data_dir, splits):
    trials = []
    for lam in PENALTIES:
        theta = _solve_ridge(*splits["train"], lam)
        trials.append(
            (
                lam,
                *(
                    _compute_cost(*splits[name], theta)
                    for name in ("train", "val", "test")
                ),
            )
        )
    expected_curve = [
        pytest.approx((index, *trial[:3]), 1e-9)
        for index, trial in enumerate(trials, 1)
    ]
    assert rows(flow.flow_validation_curve(spark, data_dir)) == expected_curve
    (best_trial,) = records(flow.flow_model_selection(spark, data_dir))
    assert tuple(best_trial.values()) == pytest.approx(
        min(trials, key=lambda trial: trial[2]), 1e-9
    )
