"""k-means on the ``features`` vector column. Cluster ids start at 1; ties go to the lowest id."""

import functools

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.functions.evaluation import once
from emberloom.functions.matrices import (
    cluster_sums,
    moved_centroids,
    squared_distances,
)
from emberloom.functions.vectors import constant, elementwise, if_finite, nearest_point
from emberloom.operators.batches import map_finite_vectors
from emberloom.operators.blocks import labelled_blocks
from emberloom.operators.matching import NEG_SQUARED_DISTANCE, find_top_matches
from emberloom.operators.sampling import sample_vectors

_MAX_UNROLLED_VALUES = 96


def assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster``, the id of the nearest centroid, or null for a non-finite point."""
    num_features = centroids.shape[1]
    if centroids.size <= _MAX_UNROLLED_VALUES:
        # Validate in a separate projection. Inside a conditional, Spark would recompute every
        # distance and generate a method too large for the JVM to compile.
        finite_features = once(if_finite("features", num_features, F.col("features")))
        validated = points.withColumn("cluster", finite_features)
        return validated.withColumn("cluster", nearest_point("cluster", centroids))

    def find_nearest(rows: np.ndarray) -> list[np.ndarray]:
        return [squared_distances(rows, centroids).argmin(axis=1) + 1]

    return map_finite_vectors(
        points, "features", num_features, find_nearest, "cluster int", keep_source=True
    )


def quantize(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster`` and replace ``features`` with the nearest centroid."""
    centroid = F.element_at(constant(centroids), F.col("cluster"))
    return assign_clusters(points, centroids).withColumn("features", centroid)


def update_centroids(assignments: DataFrame, num_features: int) -> DataFrame:
    """Return each cluster's mean as ``(cluster, centroid)``, for any number of clusters."""
    means = elementwise("sum(features[{0}]) / count(*)", num_features)
    return assignments.groupBy("cluster").agg(means.alias("centroid"))


def kmeans_from(
    points: DataFrame,
    centroids: np.ndarray,
    iterations: int = 10,
    weight: str | None = None,
) -> list[np.ndarray]:
    """Run Lloyd's algorithm from the given centroids and return the centroids after each iteration.

    Empty clusters keep their previous centroid. MLlib's k-means does not accept initial centroids.
    """
    history = [np.array(centroids, dtype=float)]
    with labelled_blocks(points, weight or F.lit(1)) as blocks:
        for _ in range(iterations):
            current = history[-1]
            if len(history) == 1 or not np.array_equal(current, history[-2]):
                zeros = np.zeros(len(current)), np.zeros(current.shape)
                sums = blocks.total(functools.partial(cluster_sums, current), *zeros)
                current = moved_centroids(current, *sums)
            history.append(current)
    return history[1:]


def kmeans(
    points: DataFrame,
    key_col: str,
    num_features: int,
    k: int,
    max_iter: int = 100,
    seed: int = 0,
) -> np.ndarray:
    """Fit ``k`` centroids with random initialization, capped at the number of distinct points.

    Empty input yields a single centroid at the origin.
    """
    vectors = points.select(array_to_vector("features").alias("features")).persist()
    try:
        if vectors.isEmpty():
            return np.zeros((1, num_features))
        # The block solver fails if random initialization picks fewer than k distinct points.
        estimator = KMeans(
            k=k, initMode="random", solver="row", maxIter=max_iter, seed=seed
        )
        centroids = np.array(estimator.fit(vectors).clusterCenters())
    finally:
        vectors.unpersist()
    if len(centroids) == k:
        return centroids
    # MLlib drops a cluster for each duplicate point sampled during random initialization.
    return kmeans_from(
        points, sample_vectors(points, key_col, num_features, k, seed), max_iter
    )[-1]


def cluster_members(assignments: DataFrame, name_col: str) -> DataFrame:
    """Return ``(cluster, name_col)`` rows, including duplicates, sorted within each partition.

    Members stay as separate rows and may span partitions, because a single cluster can hold most
    of the table.
    """
    return assignments.select("cluster", name_col).sortWithinPartitions(
        "cluster", name_col
    )


def nearest_centroids(
    points: DataFrame, key_col: str, centroids: DataFrame
) -> DataFrame:
    """Return each point's nearest centroid as ``(key_col, cluster, distance)``.

    ``centroids`` can hold any number of ``(cluster, centroid)`` rows.
    """
    candidates = centroids.selectExpr(
        "cluster AS match", "centroid AS vector", "0 AS offset"
    )
    queries = points.select(F.col(key_col).alias("id"), "features")
    return find_top_matches(queries, candidates, 1, NEG_SQUARED_DISTANCE).select(
        F.col("id").alias(key_col),
        F.col("match").cast("int").alias("cluster"),
        F.sqrt(F.abs("score")).alias("distance"),
    )
