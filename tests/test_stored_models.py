"""Tests for training, saving and reloading models, then applying them to unseen data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from emberloom.cli import main
from emberloom.jobs import tables
from emberloom.jobs.films import cross_validate_ratings
from emberloom.operators import bases
from emberloom.plans import classification, films, flow, readings
from emberloom.plans.inputs import csv_points_sql
from emberloom.sources.runs import RunLog
from emberloom.sources.tables import create_small_df
from tests.support import columns, get_latest_run, records, rows, run_sql, write_file
from tests.warehouse import write_warehouse


def _is_finite(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def _reference_projections(points: list[dict]) -> dict[int, tuple]:
    expected = {}
    finite_points = [point for point in points if _is_finite(point["features"])]
    for dataset in {
        point["dataset"] for point in finite_points if point["split"] == "train"
    }:
        dataset_points = [
            point for point in finite_points if point["dataset"] == dataset
        ]
        length_counts = Counter(
            len(point["features"])
            for point in dataset_points
            if point["split"] == "train"
        )
        num_features = min(
            length_counts, key=lambda length: (-length_counts[length], length)
        )
        dataset_points = [
            point for point in dataset_points if len(point["features"]) == num_features
        ]
        train = np.array(
            [point["features"] for point in dataset_points if point["split"] == "train"]
        )
        mean = train.mean(axis=0)
        std = train.std(axis=0, ddof=1)
        components = np.linalg.svd((train - mean) / std, full_matrices=False)[2][
            : 1 + (num_features > 2)
        ]
        components *= np.sign(components[:, :1])
        for point in dataset_points:
            if point["split"] in ("val", "test"):
                z = components @ ((point["features"] - mean) / std)
                expected[point["point_id"]] = dataset, z, z @ components
    return expected


def test_each_dataset_is_projected_onto_its_own_pca_basis(spark, data_dir, either_way):
    expected = _reference_projections(run_sql("FROM sample_points", data_dir))
    projected_df = readings.stored_basis_projection(spark, data_dir)
    actual = rows(projected_df)
    assert projected_df.columns == ["point_id", "dataset", "z", "recovered"]
    assert [row[0] for row in actual] == sorted(expected)
    for point_id, dataset, z, reconstructed in actual:
        assert dataset == expected[point_id][0]
        assert z + reconstructed == pytest.approx(
            np.concatenate(expected[point_id][1:]), abs=1e-8
        )


def test_pca_handles_tied_vector_lengths_single_rows_and_unknown_datasets(
    spark, tmp_path, output
):
    train = [
        ("a", [0.0]),
        ("a", [2.0]),
        ("a", [1.0, 2.0]),
        ("a", [3.0, 4.0]),
        ("b", [5.0, 5.0]),
    ]
    train += [("c", []), ("c", None)]
    held_out = [
        ("a", [3.0]),
        ("b", [1.0, 9.0]),
        ("a", [1.0, 2.0]),
        ("c", [1.0]),
        ("d", [1.0]),
    ]
    points = [(name, "val", x) for name, x in held_out] + [
        (name, "train", x) for name, x in train
    ]
    data = [(point_id, *point, None) for point_id, point in enumerate(points)]
    warehouse = write_warehouse(tmp_path, {"sample_points": data})
    assert rows(readings.stored_basis_projection(spark, warehouse, output)) == [
        (0, "a", pytest.approx([2**0.5]), pytest.approx([2**0.5])),
        (1, "b", [0.0], [0.0, 0.0]),
    ]
    fit_run, projection_run = map(RunLog(spark, output).finished, range(2))
    assert (fit_run.figures, projection_run.figures) == (
        {"unusable_points": 4},
        {"unusable_points": 3},
    )
    _, num_examples, *values = rows(fit_run.read_table("bases"))[0]
    assert [num_examples, *np.ravel(values)] == pytest.approx([2, 1, 2**0.5, 0.5, 1])


def test_pca_merges_per_dataset_statistics_across_batches(
    spark, output, small_batches, monkeypatch
):
    monkeypatch.setattr(bases, "_HELD_VALUES", 30)
    df = spark.range(0, 600, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id % 20) AS site",
        "id AS `x.1`",
        "array(-2 * id, 7) AS rest",
        "1 AS z",
    )
    fitted_bases = columns(
        tables.fit_table_bases(df, output, ["x.1", "rest"], "site", 1), "dataset"
    )
    assert (len(fitted_bases["examples"]), fitted_bases["examples"].sum()) == (20, 600)
    assert fitted_bases["loadings"] == pytest.approx(
        np.tile([0.5**0.5, -(0.5**0.5), 0], (20, 1))
    )
    projected_df = tables.project_table(
        df, get_latest_run(spark, output).location, None
    )
    assert projected_df.columns == [*df.columns, "recovered"]
    assert np.square(columns(projected_df, "site")["z"]).sum() == pytest.approx(
        2 * (600 - 20)
    )


def _compute_dual_bound(features: np.ndarray, labels: np.ndarray) -> float:
    """Return a lower bound on the optimal SVM objective at c = 1 via maximal-violating-pair SMO."""
    dual_coefs = np.zeros(len(labels))
    weights = np.zeros(features.shape[1])
    lower = np.minimum(labels, 0)
    upper = np.maximum(labels, 0)
    for _ in range(50_000):
        gradient = labels - features @ weights
        i = np.where(dual_coefs < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coefs > lower, gradient, np.inf).argmin()
        violation = gradient[i] - gradient[j]
        direction = features[i] - features[j]
        if violation < 1e-3:
            break
        step = min(
            violation / max(direction @ direction, 1e-12),
            upper[i] - dual_coefs[i],
            dual_coefs[j] - lower[j],
        )
        dual_coefs[[i, j]] += step, -step
        weights += step * direction
    return dual_coefs @ labels - weights @ weights / 2


def test_clinic_svm_objective_is_near_optimal(spark, data_dir, output):
    scored_df = classification.table_svm_classification(spark, data_dir, output)
    assert scored_df.columns == ["line_id", "file_name", "margin", "prediction"]
    actual = columns(scored_df, "line_id")
    assert (actual["prediction"] == (actual["margin"] >= 0)).all()
    sql = f"FROM ({csv_points_sql('clinic_train', 9)}) WHERE v[9] IN (0, 1) ORDER BY line_id"
    values = np.array([row["v"] for row in run_sql(sql, data_dir)])
    features = values[:, :8]
    labels = 2 * values[:, 8] - 1
    scaled = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    margins = actual["margin"][actual["file_name"] == "clinic_train"]
    weights = np.linalg.lstsq(scaled, margins)[0]
    assert margins == pytest.approx(scaled @ weights + margins.mean())
    objective = weights @ weights / 2 + np.maximum(1 - labels * margins, 0).sum()
    assert objective <= 1.01 * _compute_dual_bound(scaled, labels)

    load_run, train_run, scoring_run = map(RunLog(spark, output).finished, range(3))
    (input_count,) = run_sql(
        "SELECT count(*) AS n FROM csv_lines WHERE file_name ^@ 'clinic'", data_dir
    )
    assert (
        sum(load_run.figures.values()) + scoring_run.rows["predictions"]
        == input_count["n"]
    )
    is_correct = (margins >= 0) == (labels > 0)
    assert train_run.figures["train_accuracy_pct"] == pytest.approx(
        100 * is_correct.mean()
    )


def test_table_svm_resolves_columns_by_name_and_rejects_invalid_input(spark, output):
    data = [
        (1e9, [5.0], False),
        (1e9 + 2, [5.0], True),
        (None, [5.0], True),
        (0.0, [5.0], None),
    ]
    train_df = create_small_df(
        spark, "grams double, rest array<double>, sick boolean", data
    )
    tables.train_table_svm(train_df, output, ["grams", "rest"], "sick", c=100.0)
    run = get_latest_run(spark, output)
    assert run.figures == {"unusable_points": 2, "train_accuracy_pct": 100.0}

    test_df = create_small_df(
        spark, "rest array<int>, grams double", [([9], 1e9 + 4), ([], 1e9)]
    )
    scored_df = tables.classify_table(test_df, run.location, None).select(
        "margin", "prediction"
    )
    assert rows(scored_df) == [(None, None), (pytest.approx(3, rel=0.01), 1)]
    with pytest.raises(ValueError, match="grams"):
        tables.classify_table(test_df.drop("grams"), run.location, None)
    with pytest.raises(ValueError, match="takes 2 features"):
        tables.classify_table(test_df.filter("size(rest) = 0"), run.location, None)
    with pytest.raises(ValueError, match="both 0 and 1"):
        tables.train_table_svm(train_df.filter("sick"), None, ["grams"], "sick")


def test_saved_model_recommends_for_existing_and_new_users(spark, data_dir, output):
    recs_by_user = defaultdict(list)
    for row in records(
        films.recommend_from_trained_model(spark, data_dir, output).sort("place")
    ):
        recs_by_user[row["user_id"]].append(row)
    train_run = RunLog(spark, output).finished(0)
    film_columns = columns(train_run.read_table("films"), "film_id")
    film_ids, means, film_factors = film_columns.values()
    user_factors = dict(rows(train_run.read_table("users")))
    ratings = run_sql(films.RATINGS_SQL, data_dir)
    assert set(user_factors) == {row["user_id"] for row in ratings if not row["is_new"]}

    new_user_ratings = [
        row
        for row in ratings
        if row["user_id"] not in user_factors and row["film_id"] in film_ids
    ]
    assert new_user_ratings
    for user_id in {row["user_id"] for row in new_user_ratings}:
        user_ratings = [row for row in new_user_ratings if row["user_id"] == user_id]
        indices = np.searchsorted(film_ids, [row["film_id"] for row in user_ratings])
        centred = np.r_[
            [row["rating"] for row in user_ratings] - means[indices], np.zeros(10)
        ]
        user_factors[user_id] = np.linalg.lstsq(
            np.vstack([film_factors[indices], 10**0.5 * np.eye(10)]), centred
        )[0]
    assert recs_by_user.keys() == user_factors.keys()
    for user_id, recs in recs_by_user.items():
        scores = means + film_factors @ user_factors[user_id]
        indices = np.searchsorted(film_ids, [row["film_id"] for row in recs])
        assert np.allclose(
            [row["score"] for row in recs], [scores[indices], -np.sort(-scores)[:10]]
        )
        assert np.allclose([row["user_factors"] for row in recs], user_factors[user_id])
        assert np.array_equal(
            [row["film_factors"] for row in recs], film_factors[indices]
        )


def test_recommendations_use_factors_from_specified_run(spark, awkward, output):
    films.factorize_ratings(spark, awkward, output, rank=3)
    run = get_latest_run(spark, output)
    recs_df = films.recommend_from_trained_model(spark, awkward, model=run.location)
    factors_df = recs_df.filter("place = 1").select("user_id", "user_factors")
    assert rows(factors_df) == rows(run.read_table("users"))


def test_cross_validation_compares_factorization_with_out_of_fold_mean_baseline(
    spark, data_dir, output
):
    actual = rows(films.rating_cross_validation(spark, data_dir, output))
    expected = run_sql(
        f"""
        SELECT user_id, film_id, (((user_id::HUGEINT + film_id) % 3 + 3) % 3)::INTEGER AS fold,
            rating, avg(rating) OVER (
                PARTITION BY film_id ORDER BY fold
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
            )
        FROM ({films.RATINGS_SQL}) ORDER BY user_id, film_id
        """,
        data_dir,
    )
    expected = [tuple(row.values()) for row in expected]
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx([row[4] for row in expected])

    fold, rating, baseline, prediction = np.array(
        [row[2:] for row in actual], dtype=float
    ).T
    metrics = get_latest_run(spark, output).figures
    assert (
        metrics["unpredicted_ratings"]
        == np.isnan(baseline).sum()
        == np.isnan(prediction).sum()
    )
    for name, estimate in ("baseline_rmse", baseline), ("prediction_rmse", prediction):
        masks = {"all": fold >= 0} | {
            str(fold_id): fold == fold_id for fold_id in range(3)
        }
        expected_rmse = {
            key: np.nanmean((estimate - rating)[mask] ** 2) ** 0.5
            for key, mask in masks.items()
        }
        assert metrics[name] == pytest.approx(expected_rmse)
    assert metrics["prediction_rmse"]["all"] < metrics["baseline_rmse"]["all"]


def test_cross_validation_does_not_leak_held_out_ratings(spark):
    def predict_fold_zero(held_out_rating: float) -> list[tuple]:
        pairs = [(user, film) for user in range(6) for film in range(6)] + [
            (2**63 - 1, 2),
            (0, 9),
        ]
        data = [
            (u, f, 1.0 + u * f % 5 if (u + f) % 3 else held_out_rating)
            for u, f in pairs
        ]
        ratings_df = create_small_df(
            spark, "user_id bigint, film_id bigint, rating double", data
        )
        predictions_df = cross_validate_ratings(
            ratings_df, None, rank=1, lam=1.0
        ).filter("fold = 0")
        return rows(predictions_df.drop("fold", "rating"))

    low_rating_rows = predict_fold_zero(1.0)
    high_rating_rows = predict_fold_zero(5.0)
    assert [row[3] for row in low_rating_rows] == pytest.approx(
        [row[3] for row in high_rating_rows]
    )
    predictions = {row[:2]: row[2:] for row in low_rating_rows}
    assert predictions[0, 9] == (None, None)
    assert predictions[2**63 - 1, 2] == (2.25, 2.25)


def test_saved_polynomial_model_scores_unlabelled_rows(spark, awkward):
    scores = {
        point_id: values
        for point_id, *values in rows(flow.stored_polynomial_scoring(spark, awkward))
    }
    levels = {
        point["point_id"]: point["features"][0]
        for point in run_sql("FROM sample_points WHERE dataset = 'flow'", awkward)
        if _is_finite(point["features"]) and len(point["features"]) == 1
    }
    assert {point_id: x for point_id, (x, _) in scores.items()} == levels
    for row in records(flow.flow_polynomial_regression(spark, awkward)):
        assert scores[row["point_id"]][1] == pytest.approx(row["prediction"])


def test_score_chips_cli_scores_csv_and_validates_model_shape(
    spark, awkward, tmp_path, output
):
    chips_path = write_file(tmp_path / "chips.csv", "0,0,7", "1,?,0")
    command = ["score-chips", chips_path, f"{awkward}/model_weights.parquet", output]
    main(command)
    run = get_latest_run(spark, output)
    (bias,) = run_sql("FROM model_weights WHERE matrix = 'chips' AND j = 0", awkward)
    ((_, probability, _),) = rows(run.read_table("verdicts"))
    assert probability == pytest.approx(1 / (1 + math.exp(-bias["weight"])))
    assert run.figures == {"malformed_lines": 1}
    with pytest.raises(ValueError, match="shape"):
        main([*command, "--degree", "5"])
