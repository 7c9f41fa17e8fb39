"""Colour quantization of photos ``(picture_id, pixels)``, with RGB values from 0 to 255."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.functions.evaluation import once
from emberloom.functions.matrices import (
    cluster_sums,
    moved_centroids,
    squared_distances,
    to_list_array,
)
from emberloom.operators.batches import derive_columns

CHANNELS = ("red", "green", "blue")
FULL_INTENSITY = 255.0
_PIXELS_PER_STRIP = 1024


def pixel_count() -> Column:
    """Return the number of pixels in a photo."""
    return F.expr(f"int(size(pixels) div {len(CHANNELS)})")


def pixel_at(index: Column) -> Column:
    """Return the channel values of the pixel at a 0-based index."""
    offset = index * len(CHANNELS)
    return F.array(
        *(F.col("pixels")[offset + channel] for channel in range(len(CHANNELS)))
    )


def explode_pixels(photos: DataFrame) -> DataFrame:
    """Explode non-empty photos into one ``(picture_id, pixel_no, features)`` row per pixel."""
    indices = F.explode(F.sequence(F.lit(0), pixel_count() - 1)).alias("pixel_no")
    exploded = photos.select("picture_id", "pixels", indices)
    return exploded.select(
        "picture_id", "pixel_no", pixel_at(F.col("pixel_no")).alias("features")
    )


def repartition_pixels(photos: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_pixels`, evenly partitioned regardless of input skew.

    Photos are shuffled once as strips, which keeps the shuffle compact and spreads even a single
    very large photo across tasks.
    """
    starts = F.explode(
        F.sequence(F.lit(0), pixel_count() - 1, F.lit(_PIXELS_PER_STRIP))
    )
    values = F.slice(
        "pixels", F.col("start") * len(CHANNELS) + 1, _PIXELS_PER_STRIP * len(CHANNELS)
    )
    # Treat each strip as a small photo, keyed by the original id and its start offset.
    strips = photos.withColumn("start", starts).select(
        F.struct("picture_id", "start").alias("picture_id"), values.alias("pixels")
    )
    return explode_pixels(strips.hint("rebalance", "picture_id")).selectExpr(
        "picture_id.picture_id", "picture_id.start + pixel_no AS pixel_no", "features"
    )


def _learn_palette(pixels: np.ndarray, palette: np.ndarray, iterations: int) -> tuple:
    """Run k-means (Lloyd's algorithm) on one photo; return the palette, codes and squared error."""
    for _ in range(iterations):
        palette = moved_centroids(
            palette, *cluster_sums(palette, pixels, np.ones(len(pixels)))
        )
    distances = squared_distances(pixels, palette)
    return palette.ravel(), distances.argmin(axis=1) + 1, distances.min(axis=1).sum()


def compress_photos(
    photos: DataFrame, num_colours: int = 16, iterations: int = 10, seed: int = 0
) -> DataFrame:
    """Replace ``pixels`` with a per-photo ``palette``, its ``codes`` and the ``squared_error``.

    Colours are scaled to [0, 1] and codes are 1-based. Each photo is one row, so all iterations run
    locally without a shuffle. Its random initialization depends only on the seed and the photo id.
    """

    def compress_batch(batch: pa.StructArray) -> tuple:
        seeds = batch.field("draw").to_numpy().view(np.uint64)
        results = []
        for photo_seed, values in zip(seeds, batch.field("pixels")):
            pixels = (
                values.values.to_numpy().reshape(-1, len(CHANNELS)) / FULL_INTENSITY
            )
            centroids = np.random.default_rng(photo_seed).choice(
                pixels, num_colours, len(pixels) < num_colours
            )
            results.append(_learn_palette(pixels, centroids, iterations))
        palettes, codes, errors = zip(*results)
        all_codes = to_list_array(np.concatenate(codes), list(map(len, codes)))
        return np.stack(palettes), all_codes, np.array(errors)

    seeded_photo = F.struct(
        F.xxhash64(F.lit(seed), "picture_id").alias("draw"), "pixels"
    )
    schema = "palette array<double>, codes array<int>, squared_error double"
    return derive_columns(
        photos.withColumn("pixels", seeded_photo), "pixels", compress_batch, schema
    )


def decompress_photos(compressed: DataFrame) -> DataFrame:
    """Replace ``palette`` and ``codes`` with the decoded ``pixels``."""
    rgb_values = F.transform(
        "palette", lambda value: F.rint(value * FULL_INTENSITY).cast("smallint")
    )

    def lookup_colour(code: Column) -> Column:
        return F.slice("palette", (code - 1) * len(CHANNELS) + 1, len(CHANNELS))

    scaled = compressed.withColumn("palette", once(rgb_values))
    pixels = F.flatten(F.transform("codes", lookup_colour))
    return scaled.withColumn("pixels", pixels).drop("palette", "codes")
