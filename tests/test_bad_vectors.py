"""Tests that invalid vectors yield nulls, whether or not the model is small enough for codegen."""

import numpy as np
import pytest

from emberloom.operators.clustering import assign_clusters
from emberloom.operators.pca import Components, pca_project, pca_recover
from emberloom.operators.scaling import Scaling, apply_scaling
from emberloom.sources.tables import create_small_df
from tests.support import rows


def _create_points_df(spark, width):
    """Create a DataFrame with a full batch of invalid vectors followed by one valid vector."""
    valid = [3.0] * width
    invalid = [
        None,
        [],
        valid[1:],
        [*valid, 3.0],
        *([x, *valid[1:]] for x in (None, np.nan, np.inf)),
    ]
    return create_small_df(
        spark, "id int, features array<double>", list(enumerate([*invalid, valid]))
    )


def _get_single_valid_result(df):
    *invalid_results, valid_result = (row[1:] for row in rows(df))
    assert invalid_results == [(None,) * len(valid_result)] * 7
    return valid_result


@pytest.mark.parametrize("count", [48, 49])
def test_cluster_assignment_returns_null_for_invalid_vectors(
    spark, small_batches, count
):
    centroids = np.repeat(np.arange(count), 2).reshape(count, 2)
    assert _get_single_valid_result(
        assign_clusters(_create_points_df(spark, 2), centroids).drop("features")
    ) == (4,)


@pytest.mark.parametrize("width", [64, 65])
def test_scaling_and_pca_return_null_for_invalid_vectors(spark, small_batches, width):
    points_df = _create_points_df(spark, width)
    scaling = Scaling(np.ones(width), np.full(width, 2.0))
    assert _get_single_valid_result(apply_scaling(points_df, scaling)) == (
        [1.0] * width,
    )
    components = Components(scaling, np.ones(1), np.eye(1, width))
    reconstructed_df = pca_recover(pca_project(points_df, components), components)
    assert _get_single_valid_result(reconstructed_df) == (
        [1.0],
        width - 1,
        [1.0] + [0.0] * (width - 1),
    )
