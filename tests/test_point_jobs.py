"""Tests for jobs that train on any table of feature vectors, save the model and score new rows."""

import math

import numpy as np
import pytest

from emberloom.jobs import points as jobs
from emberloom.operators.scaling import fit_scaling
from emberloom.plans.classification import chip_classifier, chip_scoring
from tests.support import columns, get_latest_run, rows

INVALID_VECTORS = [None, [], [1.0], [1.0, None, 0.0], [math.nan, 0.0, 0.0], [0.0] * 4]


def create_vectors_df(spark, vectors, targets=None):
    targets = [0] * len(vectors) if targets is None else targets
    data = list(zip(range(len(vectors)), vectors, targets))
    return spark.createDataFrame(
        data, "serial bigint, features array<double>, target int"
    )


@pytest.mark.parametrize(
    ("train", "classify", "options", "is_positive"),
    [
        (
            jobs.train_linear_svm,
            jobs.classify_with_linear_svm,
            {},
            lambda x: sum(x) > 0.5,
        ),
        (
            jobs.train_gaussian_svm,
            jobs.classify_with_gaussian_svm,
            {"sigma": 0.6, "landmarks": 64},
            lambda x: math.hypot(*x) > 0.9,
        ),
    ],
    ids=["linear", "gaussian"],
)
def test_saved_svm_classifies_new_rows(
    spark, output, train, classify, options, is_positive
):
    vectors = np.random.default_rng(0).uniform(-1, 1, (300, 3)).tolist()
    targets = [int(is_positive(vector)) for vector in vectors]
    train_df = create_vectors_df(
        spark, vectors + INVALID_VECTORS + vectors[:2], targets + [1] * 6 + [None, 2]
    )
    train(train_df, 3, output, **options)
    run = get_latest_run(spark, output)
    assert run.figures == {"unusable_points": 8}

    test_df = create_vectors_df(
        spark, [[0.0, 0.0, -0.2], [0.8, 0.8, 0.8], *INVALID_VECTORS]
    )
    scored_df = classify(test_df, run.path("model"), None)
    assert scored_df.columns == [*test_df.columns, "margin", "prediction"]
    assert rows(scored_df.select("serial", "prediction")) == list(
        enumerate([0, 1] + [None] * 6)
    )


def test_saved_detectors_flag_anomalies(spark, output):
    inliers = np.random.default_rng(0).uniform(-1, 1, (300, 3)).tolist()
    val_df = create_vectors_df(
        spark, inliers[:50] + [[6.0, 0.0, 0.0], None], [0] * 50 + [1, 1]
    )
    detectors_df = jobs.train_anomaly_detectors(
        create_vectors_df(spark, inliers + INVALID_VECTORS), val_df, 3, output
    )
    assert rows(detectors_df.select("dataset", "f1")) == [(jobs.DEFAULT_DATASET, 1.0)]
    run = get_latest_run(spark, output)
    assert run.figures == {"unusable_points": 6, "unusable_examples": 1}

    test_df = create_vectors_df(
        spark, [[0.0, 0.0, 0.0], [0.0, -9.0, 0.0], *INVALID_VECTORS]
    )
    assert rows(
        jobs.list_anomalies(test_df, run.path("detectors"), output).select("serial")
    ) == [(1,)]
    assert get_latest_run(spark, output).figures == {"anomalies": 1}


def test_training_rejects_wrong_dimension_and_constant_features(spark, output):
    constant_feature_df = create_vectors_df(spark, [[1.0, 2.0], [1.0, 3.0]], [0, 1])
    with pytest.raises(ValueError, match="width"):
        jobs.train_linear_svm(constant_feature_df, 3, output)
    with pytest.raises(ValueError, match="vary"):
        jobs.train_anomaly_detectors(
            constant_feature_df, constant_feature_df, 2, output
        )


def test_saved_chip_model_reproduces_training_scores(spark, supplied, output):
    train_scores = columns(chip_classifier(spark, supplied, output), "line_id")
    model_path = get_latest_run(spark, output).path("model")
    scores = dict(
        rows(chip_scoring(spark, supplied, model_path).select("line_id", "probability"))
    )
    assert [scores[line_id] for line_id in train_scores["line_id"]] == pytest.approx(
        train_scores["probability"]
    )


def test_scaling_is_exact_for_constant_features_and_rejects_mixed_lengths(spark):
    scaling = fit_scaling(
        create_vectors_df(spark, [[0.1, 0.0], [0.1, 4.0], [0.1, 8.0], None]), unit=2
    )
    assert (scaling.mean[0], scaling.deviation[0]) == (0.05, 0.0)
    assert (scaling.mean[1], scaling.deviation[1]) == pytest.approx((2.0, 2.0))
    with pytest.raises(ValueError, match="equally long"):
        fit_scaling(create_vectors_df(spark, [[1.0], [1.0, 2.0]]))
