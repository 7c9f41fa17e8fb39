"""Tests for logistic regression, random forests, SVMs and neural networks."""

import numpy as np
import pytest

from emberloom.errors import ConvergenceError
from emberloom.functions.matrices import with_intercept
from emberloom.operators import svm
from emberloom.operators.blocks import labelled_blocks
from emberloom.operators.hinge import fit_hinge
from emberloom.operators.kernels import (
    KernelMap,
    gaussian_kernel,
    landmark_similarities,
)
from emberloom.operators.logistic import (
    logistic_fit,
    logistic_gradient,
    logistic_predict,
    one_vs_rest_fit,
    one_vs_rest_predict,
)
from emberloom.operators.network import (
    Network,
    network_fit,
    network_loss,
    network_predict,
)
from emberloom.plans import classification, digits, margins
from emberloom.plans.inputs import csv_points_sql, sample_points_sql
from tests.exact import minimize_hinge_objective, hinge_objective
from tests.support import (
    columns,
    get_latest_run,
    create_points_df,
    records,
    rows,
    run_sql,
    fetch_sql_columns,
)


def _load_labeled_points(data_dir, file_name, num_fields):
    ids, values = fetch_sql_columns(
        f"FROM ({csv_points_sql(file_name, num_fields)}) WHERE v[-1] IN (0, 1)",
        data_dir,
    )
    return ids, values[:, :-1], values[:, -1]


def _reference_probabilities(features, targets, reg_param):
    design = with_intercept(features)
    theta = np.zeros(design.shape[1])
    penalty = np.diag([0] + [reg_param] * features.shape[1])
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ theta))
        hessian = (design.T * probs * (1 - probs)) @ design + penalty
        theta -= np.linalg.solve(
            hessian, design.T @ (probs - targets) + penalty @ theta
        )
    return probs


def test_admission_probabilities_match_reference(spark, data_dir, output):
    ids, scores, labels = _load_labeled_points(data_dir, "exams", 3)
    result = columns(
        classification.admission_classifier(spark, data_dir, output), "line_id"
    )
    assert result["line_id"].tolist() == ids.tolist()
    assert result["probability"] == pytest.approx(
        _reference_probabilities(scores, labels, 0), abs=1e-9
    )
    metrics = get_latest_run(spark, output).figures
    assert metrics["train_accuracy_pct"] == pytest.approx(
        100 * np.mean(result["prediction"] == labels)
    )
    line_count = len(run_sql("FROM csv_lines WHERE file_name = 'exams'", data_dir))
    assert metrics["malformed_lines"] == line_count - len(ids)


def test_chip_probabilities_match_reference(spark, data_dir):
    _, features, labels = _load_labeled_points(data_dir, "chips", 3)
    a, b = features.T
    poly_features = np.column_stack(
        [a ** (i - j) * b**j for i in range(1, 7) for j in range(i + 1)]
    )
    result = columns(classification.chip_classifier(spark, data_dir), "line_id")
    assert result["probability"] == pytest.approx(
        _reference_probabilities(poly_features, labels, 1), abs=1e-9
    )


@pytest.mark.parametrize(
    "targets", [[0, 0, 1, 1], [1, 1, 1, 1]], ids=["separable", "one_class"]
)
def test_logistic_fit_without_finite_minimum_classifies_all_rows_correctly(
    spark, targets
):
    points_df = create_points_df(
        spark, [[1, 7], [50, 7], [50.01, 7], [900, 7]], targets
    )
    theta, _ = logistic_fit(points_df, 2)
    assert (
        columns(logistic_predict(points_df, theta), "id")["prediction"].tolist()
        == targets
    )


@pytest.mark.parametrize("far", [1e6, -1e18])
def test_logistic_fit_is_unaffected_by_correctly_classified_outlier(spark, far):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 2))
    targets = features.sum(axis=1) + rng.normal(size=200) > 0
    theta, _ = logistic_fit(
        create_points_df(spark, [*features, [far, far]], [*targets, far > 0]), 2
    )
    probs = 1 / (1 + np.exp(-with_intercept(features) @ theta))
    assert probs == pytest.approx(
        _reference_probabilities(features, targets, 0), abs=1e-9
    )


def test_logistic_cost_stays_finite_for_extreme_scores(spark):
    points_df = create_points_df(spark, [[1e6], [-1e6]], [0, 1])
    assert rows(logistic_gradient(points_df, np.array([0.0, 1.0]))) == [
        (2, 1e6, 1e6, [0.0, 1e6])
    ]
    assert records(logistic_gradient(points_df, np.zeros(2)))[0][
        "cost"
    ] == pytest.approx(np.log(2))


def test_random_forest_accuracy_on_held_out_data(spark, data_dir):
    ids, _, labels = _load_labeled_points(data_dir, "clinic_test", 9)
    predictions = dict(
        rows(classification.clinic_forest(spark, data_dir).drop("features"))
    )
    assert (
        np.mean(np.array([predictions[line_id] for line_id in ids]) == labels) >= 0.77
    )


def test_linear_svm_objective_is_near_optimal(spark, data_dir):
    points_sql = (
        f"SELECT point_id, features, target FROM ({sample_points_sql(margins=2)})"
    )
    _, features, targets = fetch_sql_columns(
        f"{points_sql} WHERE target IN (0, 1)", data_dir
    )
    (result,) = records(margins.linear_svm(spark, data_dir))
    theta = np.array([result["bias"], result["w1"], result["w2"]])
    assert result["examples"] == len(targets)
    assert result["objective"] == pytest.approx(
        hinge_objective(features, targets, theta, 1)
    )
    assert result["accuracy"] == pytest.approx(
        np.mean((with_intercept(features) @ theta >= 0) == targets)
    )
    min_objective = hinge_objective(
        features, targets, minimize_hinge_objective(features, targets, 1), 1
    )
    assert result["objective"] <= 1.002 * min_objective


@pytest.mark.parametrize(
    ("scale", "shift", "gap"), [(1, 0, 1), (1000, 0, 0), (1000, 0, 1), (1, 1e4, 0)]
)
def test_linear_svm_handles_unscaled_and_separable_data(spark, scale, shift, gap):
    rng = np.random.default_rng(3)
    features = rng.uniform(-1, 1, (200, 2))
    targets = (features[:, 0] + (1 - gap) * rng.normal(0, 0.2, 200) > 0.6).astype(float)
    features = (features + gap * targets[:, None] * 0.1) * scale + shift
    theta = svm.linear_svm_fit(create_points_df(spark, features, targets), 2)
    min_objective = hinge_objective(
        features, targets, minimize_hinge_objective(features, targets, 1), 1
    )
    assert hinge_objective(features, targets, theta, 1) <= 1.01 * min_objective


@pytest.mark.parametrize("label", [0, 1])
def test_linear_svm_fits_single_class_with_bias_only(spark, label):
    points_df = create_points_df(spark, [[1, 2], [3, 5]], [label, label])
    assert rows(
        svm.linear_svm_evaluate(points_df, svm.linear_svm_fit(points_df, 2), 1)
    ) == [(2, 0, 1)]


def test_gaussian_kernel_value(spark):
    point_df = create_points_df(spark, [[1, 2, 1]])
    landmark = np.array([[0, 4, -1]])
    (result,) = records(
        landmark_similarities(point_df, landmark, value=gaussian_kernel(2))
    )
    assert result["value"] == pytest.approx(np.exp(-9 / 8))


def test_gaussian_svm_predicts_held_out_points_and_can_be_reloaded(
    spark, data_dir, output
):
    result = columns(margins.gaussian_svm(spark, data_dir, output), "point_id")
    is_held_out = result["split"] != "train"
    assert (
        np.mean(result["prediction"][is_held_out] == result["target"][is_held_out])
        >= 0.88
    )
    points_sql = f"SELECT point_id, features FROM ({sample_points_sql(swirls=2)}) WHERE target IN (0, 1)"
    model = svm.KernelSvmModel.from_table(
        get_latest_run(spark, output).read_table("model")
    )
    assert model.margins(fetch_sql_columns(points_sql, data_dir)[1]) == pytest.approx(
        result["margin"], abs=1e-8
    )


def test_narrow_kernel_uses_enough_landmarks_to_match_full_kernel_fit(spark):
    features = np.random.default_rng(0).uniform(0, 0.4, (800, 2))
    targets = (features[:, 1] > 0.2 + 0.1 * np.sin(30 * features[:, 0])).astype(float)
    splits = np.s_[:400], np.s_[400:]
    train_df, val_df = (
        create_points_df(spark, features[split], targets[split]) for split in splits
    )
    mapped = KernelMap.from_landmarks(features[:400], 0.01)(features)
    theta = minimize_hinge_objective(mapped[:400], targets[:400], 1.0)
    full_kernel_error = np.mean(
        (mapped[400:] @ theta[1:] + theta[0] >= 0) != targets[400:]
    )

    narrow_fit, wide_fit = svm.svm_grid_search(
        train_df, val_df, features[:400], [1.0], [0.01, 0.3]
    )
    assert (len(narrow_fit.machine.support), len(wide_fit.machine.support)) == (
        400,
        256,
    )
    assert (
        narrow_fit.val_error == pytest.approx(full_kernel_error, abs=0.01)
        and narrow_fit.kernel_error < 1e-6
    )
    (low_rank_fit,) = svm.svm_grid_search(
        train_df, val_df, features[:50], [1.0], [0.01]
    )
    assert low_rank_fit.kernel_error > 0.5


def test_fit_raises_when_not_converged(spark):
    points_df = create_points_df(spark, [[0], [1], [2], [3]], [0, 1, 0, 1])
    with pytest.raises(ConvergenceError):
        logistic_fit(points_df, 1, max_iter=1)
    with labelled_blocks(points_df) as blocks, pytest.raises(ConvergenceError):
        fit_hinge(blocks, svm._DenseDesignMatrix, 1, [1.0], max_iter=1)


def test_grid_search_selects_lowest_validation_error(spark, data_dir, output):
    result = columns(
        margins.svm_grid_search(spark, data_dir, output), "c_no", "sigma_no"
    )
    kernel_errors = list(
        get_latest_run(spark, output).figures["kernel_errors"].values()
    )
    assert len(kernel_errors) == 8 and max(kernel_errors[2:]) <= svm.KERNEL_TOLERANCE
    (best_error,) = result["val_error"][result["best"]]
    assert len(result["c"]) == 64
    assert best_error == result["val_error"].min() <= 0.12
    assert result["val_error"][result["sigma"] == 30].min() >= best_error + 0.05


def test_kernel_fit_aggregates_hessians_before_collecting(spark, monkeypatch):
    features = np.random.default_rng(0).random((12_000, 2))
    points_df = create_points_df(spark, features, 1.0 * (features.sum(axis=1) > 1))
    original_to_arrow = type(points_df).toArrow
    collected_sizes = []

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        collected_sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(points_df), "toArrow", spy_to_arrow)
    candidates = svm.svm_grid_search(
        points_df, points_df, features[:256], svm.PARAM_GRID, [0.03]
    )
    assert min(candidate.val_error for candidate in candidates) < 0.02
    hessian_bytes = len(svm.PARAM_GRID) * (257 * 258 // 2) * 8
    first_step_bytes = next(
        size for size in collected_sizes if size > hessian_bytes / 2
    )
    assert first_step_bytes < 1.1 * hessian_bytes


def test_grid_search_breaks_ties_by_preferred_then_smallest_params():
    tied_candidates = [
        svm.GridSearchCandidate(c, sigma, 0.1, None)
        for c in (3.0, 1.0, 0.3)
        for sigma in (1.0, 0.3)
    ]
    assert svm.select_best_candidate(tied_candidates)[:2] == (1.0, 0.3)
    assert svm.select_best_candidate(
        [candidate for candidate in tied_candidates if candidate.c != 1]
    )[:2] == (0.3, 0.3)


def test_feature_map_approximates_kernel(spark, data_dir, output):
    _, points = fetch_sql_columns(
        f"SELECT point_id, features FROM ({sample_points_sql(swirls=2)})", data_dir
    )
    mapped = columns(margins.kernel_feature_map(spark, data_dir, output), "point_id")[
        "mapped"
    ]
    errors = [
        np.mean(
            (mapped @ vector - np.exp(-np.square(points - point).sum(axis=1) / 0.02))
            ** 2
        )
        for point, vector in zip(points, mapped, strict=True)
    ]
    assert mapped.shape[1] <= 256
    assert np.sqrt(np.mean(errors)) <= 0.02
    reloaded_map = KernelMap.from_table(
        get_latest_run(spark, output).read_table("mapping")
    )
    np.testing.assert_allclose(reloaded_map(points), mapped, atol=1e-9)


def test_network_gradient_matches_finite_differences(spark, small_batches):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(30, 3))
    targets = rng.integers(1, 4, 30)
    network = Network(rng.normal(size=(5, 4)), rng.normal(size=(3, 6)))

    def compute_cost(flat_weights):
        model = network.shaped(flat_weights)
        outputs = model.outputs(inputs)
        one_hot = np.eye(3)[targets - 1]
        loss = -np.sum(one_hot * np.log(outputs) + (1 - one_hot) * np.log(1 - outputs))
        return (loss + 3 / 2 * sum(np.sum(layer[:, 1:] ** 2) for layer in model)) / 30

    flat_weights = network.flat()
    numerical_gradient = [
        (compute_cost(flat_weights + step) - compute_cost(flat_weights - step)) / 2e-5
        for step in np.eye(len(flat_weights)) * 1e-5
    ]
    result = network_loss(create_points_df(spark, inputs, targets), network)
    assert result.cost(3) == pytest.approx(compute_cost(flat_weights))
    assert result.gradient(3).flat() == pytest.approx(numerical_gradient, abs=1e-8)


def test_one_vs_rest_matches_independent_binary_fits(spark):
    rng = np.random.default_rng(0)
    targets = rng.integers(1, 4, 120)
    features = rng.normal(size=(120, 3)) + np.eye(3)[targets - 1]
    thetas, _ = one_vs_rest_fit(create_points_df(spark, features, targets), 3, 3)
    for label, theta in enumerate(thetas, 1):
        probs = 1 / (1 + np.exp(-with_intercept(features) @ theta))
        assert probs == pytest.approx(
            _reference_probabilities(features, targets == label, 0.1), abs=1e-5
        )


def test_prediction_breaks_ties_by_lowest_class(spark):
    point_df = create_points_df(spark, [[1.0]])
    thetas = np.array([[0.0, 0.0], [1.0, 1.0], [2.0, 0.0]])
    assert records(one_vs_rest_predict(point_df, thetas))[0]["prediction"] == 2
    zero_weight_network = Network(np.zeros((1, 2)), np.zeros((3, 2)))
    assert records(network_predict(point_df, zero_weight_network))[0]["prediction"] == 1


def test_network_learns_nonlinear_decision_boundary(spark):
    inputs = np.random.default_rng(0).uniform(-3, 3, (800, 2))
    targets = 1 + (np.hypot(*inputs.T) < 2.2)
    network, _ = network_fit(
        create_points_df(spark, inputs[:600], targets[:600]), 2, 2, 8, lam=0.1
    )
    assert (
        np.mean(network.outputs(inputs[600:]).argmax(axis=1) + 1 == targets[600:])
        >= 0.9
    )


@pytest.mark.parametrize(
    ("plan", "weights", "least", "steps"),
    [
        (digits.digit_one_vs_rest, 4010, 94, 50),
        (digits.digit_network_training, 10285, 95, 400),
    ],
    ids=["one_vs_rest", "network"],
)
def test_digit_models_meet_accuracy_threshold(
    spark, data_dir, output, plan, weights, least, steps
):
    result = rows(plan(spark, data_dir, output).select("digit", "prediction"))
    is_correct = [
        digit == prediction for digit, prediction in result if digit in range(1, 11)
    ]
    run = get_latest_run(spark, output)
    assert run.figures["accuracy_pct"] == pytest.approx(100 * np.mean(is_correct))
    assert run.figures["accuracy_pct"] >= least
    assert run.rows["model"] == weights
    images = run_sql("SELECT 1 FROM pictures WHERE album = 'digits'", data_dir)
    assert run.figures["unusable_pictures"] == len(images) - len(result) > 0
    costs = run.figures["costs"]
    assert costs == sorted(costs, reverse=True)
    assert run.figures["converged"] == (len(costs) < steps)
    assert len(costs) == steps or costs[-1] == pytest.approx(costs[-2], rel=1e-9)


@pytest.mark.parametrize(
    ("train", "score"),
    [
        (classification.admission_classifier, classification.admission_scoring),
        (margins.gaussian_svm, margins.gaussian_svm_scoring),
        (digits.digit_one_vs_rest, digits.digit_one_vs_rest_scoring),
        (digits.digit_network_training, digits.digit_network_scoring),
    ],
)
def test_saved_model_reproduces_training_predictions(
    spark, awkward, output, train, score
):
    training_result_df = train(spark, awkward, output)
    scored_df = score(spark, awkward, model=get_latest_run(spark, output).path("model"))
    shared_cols = training_result_df.columns[0], "prediction"
    assert set(rows(training_result_df.select(*shared_cols))) <= set(
        rows(scored_df.select(*shared_cols))
    )


def test_digit_sample_is_roughly_uniform_without_replacement(spark, supplied):
    ids, _ = fetch_sql_columns(
        "SELECT picture_id, digit FROM pictures WHERE album = 'digits'", supplied
    )
    result = columns(digits.digit_sample(spark, supplied), "draw")
    assert result["draw"].tolist() == list(range(1, 101))
    assert len(set(result["picture_id"]) & set(ids)) == 100
    quartile_counts = np.bincount(
        np.searchsorted(ids, result["picture_id"]) * 4 // len(ids)
    )
    assert 8 <= quartile_counts.min() and quartile_counts.max() <= 45


def test_digit_sample_returns_all_images_for_small_dataset(spark, awkward):
    images = run_sql(
        "SELECT picture_id, digit FROM pictures WHERE album = 'digits' ORDER BY 1",
        awkward,
    )
    sample_df = digits.digit_sample(spark, awkward).drop("draw")
    assert rows(sample_df) == [tuple(image.values()) for image in images]
