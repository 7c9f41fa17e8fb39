"""Exact top-N similarity search without materializing the full cross join."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberloom.functions.matrices import to_matrix
from emberloom.session import get_broadcast_threshold, checkpoint_with_metrics
from emberloom.sources.tables import create_small_df

_SCORES_PER_BATCH = 2**18
_TILE_VALUES = 2**21
_DOT_PRODUCT_TOLERANCE = 1e-12
_MATCHES_SCHEMA = "id bigint, place int, match bigint, score double"


class SimilarityMetric(NamedTuple):
    """A similarity score (higher is better) that ranks like a dot product plus an offset."""

    offsets: Callable[[np.ndarray, np.ndarray], np.ndarray]
    exact: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


# The dot product plus the candidate's offset.
DOT_PRODUCT = SimilarityMetric(
    lambda vectors, offsets: offsets,
    lambda queries, vectors, offsets: (queries * vectors).sum(axis=1) + offsets,
)

# The negated squared Euclidean distance.
NEG_SQUARED_DISTANCE = SimilarityMetric(
    lambda vectors, offsets: np.square(vectors).sum(axis=1) / -2,
    lambda queries, vectors, offsets: -np.square(queries - vectors).sum(axis=1),
)


def _unpack_candidates(
    candidates: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sorted_batch = candidates.sort_by("match").combine_chunks().to_batches()[0]
    vectors = to_matrix(sorted_batch["vector"]).astype(float)
    return sorted_batch["match"].to_numpy(), vectors, sorted_batch["offset"].to_numpy()


def _match_batch(
    batch: pa.RecordBatch, candidates: tuple, n: int, metric: SimilarityMetric
) -> Iterator[pa.RecordBatch]:
    """Shortlist candidates with a matrix product, then select the top ``n`` by exact score."""
    ids, vectors, offsets = candidates
    ranking_offsets = metric.offsets(vectors, offsets)
    n = min(n, len(ids))
    max_value = abs(vectors).max()
    max_offset = abs(ranking_offsets).max()
    chunk_size = max(1, _SCORES_PER_BATCH // len(ids))
    for start in range(0, len(batch), chunk_size):
        chunk = batch.slice(start, chunk_size)
        queries = to_matrix(chunk["features"]).astype(float)
        estimates = queries @ vectors.T
        estimates += ranking_offsets
        error_bounds = _DOT_PRODUCT_TOLERANCE * (
            abs(queries).sum(axis=1) * max_value + max_offset
        )
        thresholds = np.partition(estimates, -n, axis=1)[:, -n] - error_bounds
        query_idx, match_idx = np.divmod(
            np.flatnonzero(estimates >= thresholds[:, None]), len(ids)
        )
        scores = metric.exact(
            queries[query_idx], vectors[match_idx], offsets[match_idx]
        )
        ranks = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
        top_idx = np.lexsort((match_idx, -scores, query_idx))[ranks <= n]
        yield pa.record_batch(
            {
                "id": chunk["id"].take(query_idx[top_idx]),
                "place": ranks[ranks <= n].astype(np.int32),
                "match": ids[match_idx[top_idx]],
                "score": scores[top_idx],
            }
        )


def _match_by_broadcast(
    queries: DataFrame, candidates: DataFrame, n: int, metric: SimilarityMetric
) -> DataFrame:
    broadcast = queries.sparkSession.sparkContext.broadcast(
        _unpack_candidates(candidates.toArrow())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match_batch(batch, broadcast.value, n, metric)

    return queries.mapInArrow(match_partition, _MATCHES_SCHEMA)


def _hash_to_tile(column: str, num_tiles: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_tiles)).cast("int")


def _explode_tiles(num_tiles: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))


def _match_by_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    n: int,
    metric: SimilarityMetric,
    row_tiles: int,
    col_tiles: int,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def match_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        result_batches = []
        if candidate_tile.num_rows:
            unpacked = _unpack_candidates(candidate_tile)
            for batch in query_tile.to_batches():
                result_batches += _match_batch(batch, unpacked, n, metric)
        return pa.Table.from_batches(result_batches, arrow_schema)

    left = queries.withColumns(
        {"i": _hash_to_tile("id", row_tiles), "j": _explode_tiles(col_tiles)}
    )
    right = candidates.withColumns(
        {"i": _explode_tiles(row_tiles), "j": _hash_to_tile("match", col_tiles)}
    )
    matches = (
        left.groupBy("i", "j")
        .cogroup(right.groupBy("i", "j"))
        .applyInArrow(match_tile, _MATCHES_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "match")
    )
    return matches.withColumn("place", rank).where(F.col("place") <= n)


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    n: int,
    metric: SimilarityMetric,
    tile_values: int = _TILE_VALUES,
) -> DataFrame:
    """Return the top ``n`` candidates for each query as ``(id, place, match, score)``.

    Queries are ``(id, features)`` and candidates are ``(match, vector, offset)``, both with unique
    integer ids. Ties are broken by the lower id. Candidates are broadcast if they fit, so the
    queries are not shuffled. Otherwise both sides are split into tiles of about ``tile_values``
    values, each pair of tiles is scored in a task, and only its top matches are shuffled again.
    """
    queries = queries.selectExpr("bigint(id)", "features")
    candidates, candidate_stats = checkpoint_with_metrics(
        candidates.selectExpr("bigint(match)", "vector", "double(offset)"),
        values=F.sum(F.size("vector") + 2),
    )
    if not candidate_stats["values"]:
        return create_small_df(queries.sparkSession, _MATCHES_SCHEMA)
    if candidate_stats["values"] * 8 <= get_broadcast_threshold(queries.sparkSession):
        return _match_by_broadcast(queries, candidates, n, metric)
    queries, query_stats = checkpoint_with_metrics(
        queries, values=F.sum(F.size("features") + n)
    )
    row_tiles, col_tiles = (
        (stats["values"] or 0) // tile_values + 1
        for stats in (query_stats, candidate_stats)
    )
    return _match_by_tiles(queries, candidates, n, metric, row_tiles, col_tiles)
