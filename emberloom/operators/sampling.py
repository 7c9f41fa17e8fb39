"""Exact-size random sampling, deterministic for a given seed and independent of partitioning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.operators.ordering import running_totals, top_rows
from emberloom.session import checkpoint_with_metrics
from emberloom.sources.tables import create_df_from_arrays

MAX_DRAWS = 1_000_000
_DRAWS_PER_VECTOR = 4


def _validate_sample_size(n: int) -> None:
    if not 1 <= n <= MAX_DRAWS:
        raise ValueError(f"A sample has 1 to {MAX_DRAWS:,} draws, not {n}.")


def sample_rows(
    df: DataFrame,
    key: Sequence[str],
    n: int,
    seed: int = 0,
    weight_col: str | None = None,
) -> DataFrame:
    """Sample ``n`` rows without replacement, optionally weighted by ``weight_col``.

    Each row gets an exponentially distributed sort key from the hash of its unique key. The rows
    with the smallest are selected (Efraimidis and Spirakis, 2006) and numbered by ``draw``.
    """
    _validate_sample_size(n)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) + 1) / 2.0**53
    sort_key = -F.ln(uniform) / (F.col(weight_col) if weight_col else 1)
    return top_rows(df, n, sort_key, *key).withColumnRenamed("place", "draw")


def random_centroids(
    df: DataFrame, key: Sequence[str], width: int, k: int, seed: int = 0
) -> np.ndarray:
    """Return the ``features`` of up to ``k`` random rows as a matrix, which may have duplicates."""
    sampled = (
        sample_rows(df, key, k, seed)
        .select("draw", "features")
        .toArrow()
        .sort_by("draw")
    )
    return np.array(sampled["features"].to_pylist(), dtype=float).reshape(-1, width)


def sample_vectors(
    df: DataFrame, key: str, width: int, n: int, seed: int = 0
) -> np.ndarray:
    """Sample up to ``n`` distinct ``features`` vectors into a matrix. ``key`` must be unique.

    The vectors serve as landmarks, where duplicates are redundant, so rows are oversampled and then
    deduplicated. A shuffle is needed only if nearly all rows are duplicates.
    """
    vectors = random_centroids(df, [key], width, _DRAWS_PER_VECTOR * n, seed)
    unique_vectors = list(dict.fromkeys(map(tuple, vectors)))
    if len(unique_vectors) < n and len(vectors) == _DRAWS_PER_VECTOR * n:
        return sample_vectors(
            df.select("features").distinct(), "features", width, n, seed
        )
    return np.array(unique_vectors[:n], dtype=float).reshape(-1, width)


def sample_with_replacement(
    df: DataFrame, key: str, n: int, seed: int = 0, size: str | None = None
) -> DataFrame:
    """Return ``n`` independent draws ``(draw, key, element)``. ``key`` must be unique and numeric.

    If each row represents ``size`` elements, sampling is uniform over all elements and ``element``
    is the zero-based index within the sampled row. Elements are never exploded into rows: each row
    covers a range of positions, and the ranges are matched to the sampled positions by an equi-join
    on ``n`` equal-width buckets.
    """
    _validate_sample_size(n)
    length = (F.col(size) if size else F.lit(1)).cast("bigint").alias("_length")
    ranges, metrics = checkpoint_with_metrics(
        df.select(key, length).filter(F.col("_length") > 0), total=F.sum("_length")
    )
    total = metrics["total"] or 1
    bucket_width = -(-total // n)
    positions = np.random.default_rng(seed).integers(total, size=n)
    draws = create_df_from_arrays(
        df.sparkSession,
        "draw int, _position bigint, _slot bigint",
        np.arange(1, n + 1),
        positions,
        positions // bucket_width,
    )
    ranges = running_totals(ranges, key, _end=F.col("_length"))
    buckets = F.expr(
        f"sequence((_end - _length) div {bucket_width}, (_end - 1) div {bucket_width})"
    )
    element_index = F.col("_position") - F.col("_end") + F.col("_length")
    return (
        ranges.withColumn("_slot", F.explode(buckets))
        .join(F.broadcast(draws), "_slot")
        .filter(element_index.between(0, F.col("_length") - 1))
        .select("draw", key, element_index.alias("element"))
    )
