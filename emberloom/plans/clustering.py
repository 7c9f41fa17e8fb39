"""Clustering of cars, points and embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.functions.vectors import is_finite_vector
from emberloom.jobs.clustering import cluster_named_points, load_named_points
from emberloom.operators.clustering import (
    kmeans_from,
    nearest_centroids,
    quantize,
    update_centroids,
)
from emberloom.operators.sampling import random_centroids
from emberloom.plans.inputs import (
    load_csv_lines,
    csv_numbers_sql,
    finite_vector_sql,
    sample_points,
    sample_points_sql,
)
from emberloom.sources.runs import start_run
from emberloom.sources.tables import load_table, create_small_df

BLOB_INITIAL_CENTROIDS = ((3.0, 3.0), (6.0, 2.0), (8.0, 5.0))
EMBEDDING_WIDTH = 64

_CAR_MEASURES_SQL = """(
    SELECT line_id, line AS whole, parts.name, parts.rest AS line
    FROM (
        SELECT *,
            regexp_extract(line, '^("(?:[^"]|"")*"|[^",][^,]*|),(.*)', ['name', 'rest']) AS parts
        FROM csv_lines WHERE file_name = 'cars'
    )
)"""

NAMED_POINTS_SQL = f"""
    SELECT
        line_id,
        CASE
            WHEN regexp_full_match(coalesce(whole, ''), ' *') THEN 'blank'
            WHEN len(v) = 11 AND list_count(v) = 11 THEN 'ok'
            ELSE 'malformed'
        END AS status,
        if(status = 'ok', if(name ^@ '"', replace(name[2:-2], '""', '"'), name), NULL) AS name,
        if(status = 'ok', v, NULL) AS features
    FROM ({csv_numbers_sql(_CAR_MEASURES_SQL)})
"""


def named_points_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the cars file and return each line's status, name and features."""
    return load_named_points(load_csv_lines(spark, data_dir, "cars"), output)


def car_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the cars into four clusters, numbered from 0, and write the car names per cluster."""
    clustered = cluster_named_points(load_csv_lines(spark, data_dir, "cars"), output)
    return clustered.withColumnRenamed("name", "car_name")


BLOB_CLUSTERS_SQL = f"""
    WITH RECURSIVE
    points AS (
        SELECT point_id, features[1] AS x, features[2] AS y FROM ({sample_points_sql(blobs=2)})
    ),
    centroids(step, cluster, cx, cy) AS (
        VALUES (0, 1, 3::DOUBLE, 3::DOUBLE), (0, 2, 6, 2), (0, 3, 8, 5)
        UNION ALL
        SELECT step + 1, cluster, coalesce(avg(x), cx), coalesce(avg(y), cy)
        FROM centroids LEFT JOIN (
            SELECT x, y, cluster FROM points, centroids
            QUALIFY 1 = row_number() OVER (
                PARTITION BY point_id ORDER BY pow(x - cx, 2) + pow(y - cy, 2), cluster
            )
        ) USING (cluster)
        WHERE step < 10 GROUP BY step, cluster, cx, cy
    )
    SELECT point_id, cluster, cx AS centroid_x, cy AS centroid_y
    FROM points, centroids WHERE step = 10
    QUALIFY 1 = row_number() OVER (
        PARTITION BY point_id ORDER BY pow(x - cx, 2) + pow(y - cy, 2), cluster
    )
"""


def _cluster_blobs(
    points: DataFrame,
    initial_centroids: np.ndarray,
    iterations: int,
    output: str | None,
) -> DataFrame:
    spark = points.sparkSession
    with start_run(spark, output) as run:
        history = kmeans_from(points, initial_centroids, iterations)
        rows = [
            (iteration, cluster, centroid)
            for iteration, centroids in enumerate(history, 1)
            for cluster, centroid in enumerate(centroids, 1)
        ]
        schema = "iteration int, cluster int, centroid array<double>"
        run.write_table("centroids", create_small_df(spark, schema, rows))
    return quantize(points, history[-1]).selectExpr(
        "point_id", "cluster", "features[0] AS centroid_x", "features[1] AS centroid_y"
    )


def kmeans_from_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None, iterations: int = 10
) -> DataFrame:
    """Run k-means on ``blobs`` with fixed initial centroids and write the centroid history."""
    points = sample_points(spark, data_dir, blobs=2)
    return _cluster_blobs(points, np.array(BLOB_INITIAL_CENTROIDS), iterations, output)


def kmeans_from_random_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    iterations: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on ``blobs`` from ``k`` distinct random points and write the centroid history."""
    points = sample_points(spark, data_dir, blobs=2)
    centroids = random_centroids(points, ["point_id"], 2, k, seed)
    return _cluster_blobs(
        points, centroids if len(centroids) else np.zeros((1, 2)), iterations, output
    )


_CENTROIDS_SQL = f"""
    coordinates AS (
        SELECT vec_id, label, unnest(range(64)) AS dim, unnest(embedding)::DOUBLE AS value
        FROM embeddings WHERE {finite_vector_sql("embedding", 64)}
    ),
    centroids AS (
        SELECT label AS cluster, dim, avg(value) AS mean
        FROM coordinates WHERE label IS NOT NULL GROUP BY ALL
    )
"""

LABEL_CENTROIDS_SQL = f"""
    WITH {_CENTROIDS_SQL}
    SELECT cluster, list(mean ORDER BY dim) AS centroid FROM centroids GROUP BY cluster
"""


def _load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = load_table(spark, data_dir, "embeddings").toDF(
        "vec_id", "features", "cluster"
    )
    return embeddings.filter(is_finite_vector("features", EMBEDDING_WIDTH))


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean embedding per label as ``(cluster, centroid)`` rows."""
    labelled = _load_embeddings(spark, data_dir).filter(F.col("cluster").isNotNull())
    return update_centroids(labelled, EMBEDDING_WIDTH)


NEAREST_CENTROIDS_SQL = f"""
    WITH {_CENTROIDS_SQL}
    SELECT vec_id, cluster, sqrt(sum(pow(value - mean, 2))) AS distance
    FROM coordinates JOIN centroids USING (dim)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
"""


def nearest_centroid_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to the nearest label centroid and return the label and distance."""
    centroids = label_centroids(spark, data_dir)
    return nearest_centroids(_load_embeddings(spark, data_dir), "vec_id", centroids)
