"""Image compression for the photos and faces in the ``pictures`` table."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberloom.operators.batches import repartition_for_parallelism
from emberloom.operators.clustering import assign_clusters, kmeans_from, quantize
from emberloom.operators.pca import pca_fit, pca_project, pca_recover
from emberloom.operators.photos import (
    CHANNELS,
    compress_photos,
    explode_pixels,
    pixel_at,
    pixel_count,
    decompress_photos,
    repartition_pixels,
)
from emberloom.operators.sampling import random_centroids, sample_with_replacement
from emberloom.plans.inputs import album, has_pixel_values, load_weights, theta_sql
from emberloom.session import checkpoint
from emberloom.sources.parameters import load_matrices, create_parameter_table
from emberloom.sources.runs import start_run
from emberloom.sources.tables import create_small_df

FACE_PIXELS = 1024
_NEGLIGIBLE_VARIANCE = 1e-9
_NEGLIGIBLE_LOSS = 1e-6


def _load_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    num_values = F.col("height").cast("double") * F.col("width") * len(CHANNELS)
    valid = album(spark, data_dir, "photos").filter(
        has_pixel_values(num_values) & (num_values > 0)
    )
    return valid.select("picture_id", "height", "width", "pixels")


def _channel_columns(vector: Column, data_type: str) -> list[Column]:
    return [
        vector[i].cast(data_type).alias(channel) for i, channel in enumerate(CHANNELS)
    ]


def photo_compression(
    spark: SparkSession, data_dir: str, output: str | None = None, colours: int = 16
) -> DataFrame:
    """Quantize each photo to its own palette, and write the compressed and reconstructed photos."""
    photos = repartition_for_parallelism(
        _load_photos(spark, data_dir), waves=4
    ).withColumn("pixel_count", pixel_count())
    with start_run(spark, output) as run:
        compressed = run.write_table("compressed", compress_photos(photos, colours))
        recoloured = decompress_photos(compressed).select(
            "picture_id", "height", "width", "pixels"
        )
        run.write_table("recoloured", recoloured)
        input_count = album(spark, data_dir, "photos").count()
        run.report(unusable_photos=input_count - run.rows["compressed"])
    return compressed.drop("height", "width")


QUANTIZED_PIXELS_SQL = f"""
    WITH pixels AS (
        SELECT picture_id, (pos // 3)::INTEGER AS pixel_no, list(value ORDER BY pos) AS rgb
        FROM (
            SELECT picture_id, generate_subscripts(pixels, 1) - 1 AS pos, unnest(pixels) AS value
            FROM pictures
            WHERE album = 'photos' AND len(pixels) = height::HUGEINT * width * 3
                AND list_count(pixels) = len(pixels)
        )
        GROUP BY ALL
    )
    SELECT picture_id, pixel_no, i AS colour, theta[1] AS red, theta[2] AS green, theta[3] AS blue
    FROM pixels, ({theta_sql("palette")})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY picture_id, pixel_no
        ORDER BY pow(rgb[1] - red, 2) + pow(rgb[2] - green, 2) + pow(rgb[3] - blue, 2), i
    )
"""


def palette_quantize(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Quantize every photo pixel to the nearest colour in the stored palette."""
    shapes = {"palette": (None, len(CHANNELS))}
    (palette,) = load_matrices(
        load_weights(spark, data_dir, model), shapes, first_column=1
    )
    return quantize(repartition_pixels(_load_photos(spark, data_dir)), palette).select(
        "picture_id",
        "pixel_no",
        F.col("cluster").alias("colour"),
        *_channel_columns(F.col("features"), "double"),
    )


def pixel_sample_with_replacement(
    spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample ``n`` pixels uniformly with replacement across all photos."""
    photos = _load_photos(spark, data_dir).withColumn("pixel_count", pixel_count())
    samples = sample_with_replacement(photos, "picture_id", n, seed, size="pixel_count")
    samples = samples.selectExpr("draw", "picture_id", "int(element) AS pixel_no")
    sampled_photos = photos.join(F.broadcast(samples), "picture_id")
    channel_columns = _channel_columns(pixel_at(F.col("pixel_no")), "int")
    return sampled_photos.select("draw", "picture_id", "pixel_no", *channel_columns)


def pixel_colour_map(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    colours: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Fit and save one k-means palette for all photos, and project each pixel to 2D with PCA."""
    pixels = explode_pixels(_load_photos(spark, data_dir))
    with start_run(spark, output) as run:
        # Aggregate by colour so training sees at most 256^3 rows, regardless of the photo count.
        histogram = checkpoint(pixels.groupBy("features").count())
        components = pca_fit(histogram, len(CHANNELS), 2, weight="count")
        if components is None:
            schema = "picture_id bigint, pixel_no int, colour int, z1 double, z2 double"
            return create_small_df(spark, schema)
        sampled = random_centroids(
            pixels, ["picture_id", "pixel_no"], len(CHANNELS), colours, seed
        )
        initial_centroids = np.resize(sampled, (colours, len(CHANNELS)))
        palette = kmeans_from(histogram, initial_centroids, weight="count")[-1]
        run.write_table(
            "model", create_parameter_table(spark, {"palette": palette}, first_column=1)
        )
    return pca_project(assign_clusters(pixels, palette), components).selectExpr(
        "picture_id", "pixel_no", "cluster AS colour", "z[0] AS z1", "z[1] AS z2"
    )


def face_compression(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 100
) -> DataFrame:
    """Project each face onto ``k`` principal components and compute its reconstruction error.

    Writes the components and their eigenvalues, the scaling parameters and the reconstructed faces.
    """
    valid = album(spark, data_dir, "faces").filter(has_pixel_values(FACE_PIXELS))
    faces = valid.select("picture_id", F.col("pixels").alias("features"))
    with start_run(spark, output) as run:
        components = pca_fit(faces, FACE_PIXELS, k, _NEGLIGIBLE_VARIANCE)
        if components is None:
            return create_small_df(
                spark, "picture_id bigint, z array<double>, lost double"
            )
        run.write_table("components", components.to_table(spark))
        run.write_table("scaling", components.scaling.to_table(spark))
        stored = run.write_table(
            "faces", pca_recover(pca_project(faces, components), components)
        )
    reconstruction_error = F.when(F.col("lost") < _NEGLIGIBLE_LOSS, 0.0).otherwise(
        F.col("lost")
    )
    return stored.select("picture_id", "z", reconstruction_error.alias("lost"))
