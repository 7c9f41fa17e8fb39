"""Tests for clustering, colour quantization, PCA and anomaly detection."""

import csv

import numpy as np
import pytest

from emberloom.operators.anomaly import Gaussian, fit_detectors, select_threshold
from emberloom.operators.clustering import assign_clusters, kmeans, kmeans_from
from emberloom.operators.pca import Components
from emberloom.operators.sampling import random_centroids
from emberloom.operators.scaling import Scaling, apply_scaling, fit_scaling
from emberloom.plans import clustering, pictures, readings
from emberloom.plans.inputs import sample_points, sample_points_sql
from emberloom.sources.parameters import load_matrices
from emberloom.sources.tables import create_small_df
from tests.support import (
    columns,
    get_latest_run,
    create_points_df,
    records,
    rows,
    run_sql,
    fetch_sql_columns,
)


def _squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def _unexplained_variance_ratio(points, labels):
    within_cluster_ss = sum(
        points[labels == label].var(axis=0).sum() * np.sum(labels == label)
        for label in set(labels)
    )
    return within_cluster_ss / (points.var(axis=0).sum() * len(points))


def _compute_pca(points):
    """Return the standardized points, their eigenvalues and their principal components."""
    stddevs = points.std(axis=0, ddof=1)
    scaled = (points - points.mean(axis=0)) / np.where(stddevs > 0, stddevs, np.inf)
    _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
    signs = [np.sign(row[abs(row) > 1e-9][0]) for row in components]
    return (
        scaled,
        singular_values**2 / len(points),
        components * np.array(signs)[:, None],
    )


def test_z_scores_use_sample_standard_deviation(spark):
    points_df = create_points_df(spark, [[1, 0.1], [2, 0.1], [3, 0.1]])
    scaled = columns(apply_scaling(points_df, fit_scaling(points_df)), "id")["features"]
    assert scaled.tolist() == [[-1, 0], [0, 0], [1, 0]]


@pytest.mark.parametrize("width", [2, 80])
def test_assign_clusters_breaks_ties_by_lowest_cluster_id(spark, width):
    centroids = np.array([[9], [1], [-1], [1]]) * np.ones(width)
    points_df = create_points_df(spark, np.array([[0], [-2], [8]]) * np.ones(width))
    assert columns(assign_clusters(points_df, centroids), "id")["cluster"].tolist() == [
        2,
        3,
        1,
    ]


def test_kmeans_handles_singleton_and_empty_clusters(spark):
    history = kmeans_from(
        create_points_df(spark, [[1, 2]]), np.array([[0, 0], [9, 9]]), iterations=4
    )
    assert [centroids.tolist() for centroids in history] == [[[1, 2], [9, 9]]] * 4


def test_kmeans_with_random_init_matches_lloyds_algorithm(spark, data_dir):
    query = f"SELECT point_id, features FROM ({sample_points_sql(blobs=2)})"
    _, points = fetch_sql_columns(query, data_dir)
    centroids = random_centroids(
        sample_points(spark, data_dir, blobs=2), ["point_id"], 2, 3
    )
    assert (
        len(
            {tuple(centroid) for centroid in centroids}
            & {tuple(point) for point in points}
        )
        == 3
    )
    for _ in range(10):
        nearest = _squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[nearest == cluster].mean(axis=0) for cluster in range(3)]
        )
    nearest = _squared_distances(points, centroids).argmin(axis=1)
    actual = columns(clustering.kmeans_from_random_points(spark, data_dir), "point_id")
    assert actual["cluster"].tolist() == (nearest + 1).tolist()
    np.testing.assert_allclose(
        np.c_[actual["centroid_x"], actual["centroid_y"]], centroids[nearest]
    )


@pytest.mark.parametrize("values", [[5] * 500 + [10, 20, 30], [5, 5, 10], [5]])
def test_kmeans_returns_one_centroid_per_distinct_point_up_to_k(spark, values):
    points_df = create_points_df(spark, np.outer(values, np.ones(3)))
    assert sorted(kmeans(points_df, "id", 3, k=4)[:, 0]) == sorted(set(values))


def test_car_clusters_are_compact(spark, data_dir, output):
    actual = columns(clustering.car_clusters(spark, data_dir, output), "line_id")
    lines = {row["line_id"]: row["line"] for row in run_sql("FROM csv_lines", data_dir)}
    fields = np.array(list(csv.reader(lines[line_id] for line_id in actual["line_id"])))
    features = fields[:, 1:].astype(float)
    labels = np.unique(actual["cluster"])
    means = np.array(
        [features[actual["cluster"] == label].mean(axis=0) for label in labels]
    )
    assert actual["car_name"].tolist() == fields[:, 0].tolist()
    assert set(labels) <= {0, 1, 2, 3}
    assert (
        np.mean(
            labels[_squared_distances(features, means).argmin(axis=1)]
            == actual["cluster"]
        )
        >= 0.98
    )
    assert _unexplained_variance_ratio(features, actual["cluster"]) <= 0.25
    members_df = (
        get_latest_run(spark, output).read_table("members").select("cluster", "name")
    )
    assert rows(members_df) == sorted(zip(actual["cluster"], actual["car_name"]))


@pytest.fixture
def photos(data_dir):
    """Return the RGB pixels of every valid photo, keyed and ordered by picture ID."""
    photo_rows = run_sql(
        "FROM pictures WHERE album = 'photos' ORDER BY picture_id", data_dir
    )
    return {
        photo["picture_id"]: np.reshape(photo["pixels"], (-1, 3))
        for photo in photo_rows
        if photo["pixels"] and None not in photo["pixels"]
        if len(photo["pixels"]) == photo["height"] * photo["width"] * 3
    }


def test_each_photo_is_encoded_with_its_own_palette(spark, data_dir, photos, output):
    actual = records(pictures.photo_compression(spark, data_dir, output))
    recoloured = dict(
        rows(
            get_latest_run(spark, output)
            .read_table("recoloured")
            .drop("height", "width")
        )
    )
    assert sorted(photo["picture_id"] for photo in actual) == list(photos)
    for photo in actual:
        pixels = photos[photo["picture_id"]] / 255
        palette = np.reshape(photo["palette"], (16, 3))
        distances = _squared_distances(pixels, palette)
        assert photo["pixel_count"] == len(pixels)
        assert photo["codes"] == (distances.argmin(axis=1) + 1).tolist()
        assert photo["squared_error"] == pytest.approx(distances.min(axis=1).sum())
        quantized = np.rint(palette[distances.argmin(axis=1)] * 255)
        assert recoloured[photo["picture_id"]] == quantized.ravel().tolist()


@pytest.mark.parametrize("data_dir", ["supplied"], indirect=True)
def test_quantization_error_is_low_on_real_photos(spark, data_dir, photos):
    errors = columns(
        pictures.photo_compression(spark, data_dir).drop("codes"), "picture_id"
    )
    baseline_error = sum(
        (pixels / 255).var(axis=0).sum() * len(pixels) for pixels in photos.values()
    )
    assert (
        errors["squared_error"].sum()
        <= (0.03 if len(photos) >= 200 else 0.06) * baseline_error
    )
    colours = columns(
        pictures.pixel_colour_map(spark, data_dir), "picture_id", "pixel_no"
    )["colour"]
    assert (
        _unexplained_variance_ratio(np.vstack(list(photos.values())), colours) <= 0.18
    )


def test_colour_map_quantizes_and_projects_every_pixel(spark, data_dir, photos, output):
    actual = columns(
        pictures.pixel_colour_map(spark, data_dir, output), "picture_id", "pixel_no"
    )
    pixels = np.vstack(list(photos.values()))
    scaled, _, components = _compute_pca(pixels)
    (palette,) = load_matrices(
        get_latest_run(spark, output).read_table("model"), {"palette": (16, 3)}, 1
    )
    assert (
        actual["colour"].tolist()
        == (_squared_distances(pixels, palette).argmin(axis=1) + 1).tolist()
    )
    np.testing.assert_allclose(
        np.c_[actual["z1"], actual["z2"]], scaled @ components[:2].T, atol=1e-9
    )


def test_pixel_samples_match_source_and_are_uniformly_distributed(
    spark, data_dir, photos
):
    samples = rows(pictures.pixel_sample_with_replacement(spark, data_dir))
    sizes = [len(pixels) for pixels in photos.values()]
    offsets = dict(zip(photos, np.cumsum([0, *sizes])))
    assert [row[0] for row in samples] == list(range(1, 1001))
    assert all(
        photos[picture_id][pixel_no].tolist() == rgb
        for _, picture_id, pixel_no, *rgb in samples
    )
    bin_counts = np.bincount(
        [(offsets[row[1]] + row[2]) * 4 // sum(sizes) for row in samples]
    )
    assert 185 <= bin_counts.min() and bin_counts.max() <= 315


def test_faces_are_projected_onto_principal_components(spark, data_dir, output):
    predicate = "album = 'faces' AND len(pixels) = 1024 AND list_count(pixels) = 1024"
    _, faces = fetch_sql_columns(
        f"SELECT picture_id, pixels FROM pictures WHERE {predicate}", data_dir
    )
    scaled, eigenvalues, components = _compute_pca(faces)
    top_components = components[eigenvalues >= 1e-9][:100]
    actual = columns(pictures.face_compression(spark, data_dir, output), "picture_id")
    np.testing.assert_allclose(
        actual["z"][:, : len(top_components)], scaled @ top_components.T, atol=1e-7
    )
    assert (
        actual["z"].shape[1] == 100 and not actual["z"][:, len(top_components) :].any()
    )
    squared_errors = np.square(scaled - scaled @ top_components.T @ top_components).sum(
        axis=1
    )
    np.testing.assert_allclose(
        actual["lost"], np.where(squared_errors < 1e-6, 0, squared_errors), rtol=1e-7
    )
    run = get_latest_run(spark, output)
    scaling = Scaling.from_table(run.read_table("scaling"))
    stored_components = Components.from_table(
        run.read_table("components"), scaling
    ).directions
    reconstructed = columns(run.read_table("faces"), "picture_id")["recovered"]
    np.testing.assert_allclose(
        scaling.apply(faces) @ stored_components.T @ stored_components,
        reconstructed,
        atol=1e-9,
    )


def test_server_pca_matches_numpy(spark, data_dir):
    query = f"SELECT point_id, features FROM ({sample_points_sql(servers=11)})"
    scaled, eigenvalues, components = _compute_pca(
        fetch_sql_columns(query, data_dir)[1]
    )
    fitted = columns(readings.principal_components(spark, data_dir), "component", "dim")
    assert fitted["eigenvalue"] == pytest.approx(np.repeat(eigenvalues, 11), abs=1e-10)
    assert fitted["loading"] == pytest.approx(components.ravel(), abs=1e-9)
    actual = columns(readings.pca_project_recover(spark, data_dir), "point_id")
    z = scaled @ components[:2].T
    np.testing.assert_allclose(np.c_[actual["z1"], actual["z2"]], z, atol=1e-9)
    np.testing.assert_allclose(actual["recovered"], z @ components[:2], atol=1e-9)


def test_log_density_with_full_and_diagonal_covariance(spark, data_dir):
    actual = columns(readings.gaussian_density(spark, data_dir), "point_id")
    for dataset, width in readings.WIDTHS.items():
        query = f"SELECT point_id, split, features FROM ({sample_points_sql(**{dataset: width})})"
        _, split, points = fetch_sql_columns(query, data_dir)
        centred = points - points[split == "train"].mean(axis=0)
        full_cov = np.cov(points[split == "train"].T, bias=True)
        for cov_type, covariance in ("full", full_cov), (
            "diagonal",
            np.diag(np.diag(full_cov)),
        ):
            mahalanobis_sq = np.sum(
                centred * np.linalg.solve(covariance, centred.T).T, axis=1
            )
            expected = (
                -(mahalanobis_sq + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
            )
            np.testing.assert_allclose(
                actual[f"log_density_{cov_type}"][actual["dataset"] == dataset],
                expected,
            )


@pytest.mark.parametrize("covariance", [[1.0, 0.0], [[1.0, 2.0], [2.0, 4.0]]])
def test_log_density_is_null_for_singular_covariance(spark, covariance):
    log_density = Gaussian(np.zeros(2), np.array(covariance)).log_density()
    assert rows(create_points_df(spark, [[1, 2]]).select(log_density)) == [(None,)]


def test_fit_detectors_skips_dataset_with_constant_feature(spark):
    points_df = create_points_df(spark, [[1, 5], [2, 5], [9, 5]], [0, 0, 1]).selectExpr(
        "*", "'a' AS dataset"
    )
    assert rows(fit_detectors(points_df, points_df)) == []


def test_select_threshold_matches_brute_force_search(spark):
    rng = np.random.default_rng(0)
    boundary_densities = np.linspace(0.1, 0.7, 1001)[
        np.r_[0, 1000, rng.integers(0, 1001, 58)]
    ]
    cases = {
        f"exact{case}": (
            boundary_densities,
            rng.uniform(0, 0.8, 60) > boundary_densities,
        )
        for case in range(9)
    }
    cases |= {
        "no_faults": ([0.1, 0.2], [0, 0]),
        "flat": ([0.3, 0.3], [0, 1]),
        "top": ([0, 1], [0, 1]),
    }
    input_rows, expected = [], []
    for dataset, (densities, labels) in sorted(cases.items()):
        densities, labels = np.array(densities, dtype=float), np.array(
            labels, dtype=bool
        )
        input_rows += [
            (dataset, density, float(label))
            for density, label in zip(densities, labels)
        ]
        best = (0.0, 0.0, 0, 0, labels.sum())
        for epsilon in np.linspace(densities.min(), densities.max(), 1001):
            flagged = densities < epsilon
            tp = np.sum(flagged & labels)
            fp = np.sum(flagged & ~labels)
            fn = np.sum(~flagged & labels)
            if tp and 2 * tp / (2 * tp + fp + fn) > best[1]:
                best = (epsilon, 2 * tp / (2 * tp + fp + fn), tp, fp, fn)
        expected.append((dataset, *best))
    scored_df = create_small_df(
        spark, "dataset string, density double, target double", input_rows
    )
    assert rows(select_threshold(scored_df)) == expected
