"""Approximate maximum inner product search (MIPS) over an inverted file (IVF) index.

An extra dimension maps all vectors onto a sphere, where the largest inner product is the smallest
distance (Bachrach et al., 2014). Each vector is assigned to the list of its nearest centroid, and
the lists are split into evenly sized shards. A query is routed only to the shards of the lists it
probes, where a :class:`DimensionScan` selects candidates for exact scoring.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberloom.functions.matrices import to_matrix
from emberloom.llm.arrays import lengths_to_offsets, expand_ranges, steps
from emberloom.llm.dimension_scan import DimensionScan
from emberloom.llm.tasks import with_shards
from emberloom.llm.vectors import directions, is_finite_nonzero, l2_norm
from emberloom.operators.batches import derive_columns
from emberloom.session import checkpoint, checkpoint_with_metrics
from emberloom.sources.tables import create_small_df

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROW_BATCH_SIZE = 256
_SAMPLES_PER_LIST = 16
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    Centroids are fitted on at most ``sample_size`` vectors. The probe count is the smallest at
    which ``trial_queries`` sampled queries reach ``recall`` against an exact search of all rows.
    Each task processes about ``shard_size`` vectors and ``task_queries`` queries.
    """

    recall: float = 0.96
    sample_size: int = 16_384
    trial_queries: int = 256
    block_width: int = 16
    significance: float = 0.002
    shard_size: int = 8192
    task_queries: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class _Lists:
    """Coarse quantizer that maps vectors with norm up to ``longest`` to centroids on a sphere."""

    longest: float
    centroids: np.ndarray

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = np.divide(vectors, self.longest, dtype=float)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))]
        )

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        batches = (
            self.lifted(vectors[rows]) for rows in steps(len(vectors), _ROW_BATCH_SIZE)
        )
        return np.concatenate(
            [(batch @ self.centroids.T).argmax(axis=1) for batch in batches]
        )

    def affinities(
        self, queries: np.ndarray, lists: np.ndarray | slice = np.s_[:]
    ) -> np.ndarray:
        return _augment_queries(queries) @ self.centroids[lists].T

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, num_lists: int) -> "_Lists":
        """Fit spherical k-means, initialized from the first rows of a random sample."""
        points = cls(max_norm, np.empty(0)).lifted(sample)
        lists = cls(max_norm, np.unique(points[:num_lists], axis=0))
        for _ in range(_KMEANS_ITERATIONS):
            sums = np.zeros_like(lists.centroids)
            np.add.at(sums, lists.assign(sample), points)
            new_centroids = np.where(
                sums.any(axis=1, keepdims=True), sums, lists.centroids
            )
            lists = cls(max_norm, directions(new_centroids))
        return lists


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.pad(directions(queries), ((0, 0), (0, 1)))


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["embedding"].combine_chunks()).astype(float)


def _prepare_vectors(vectors: DataFrame, dim: int) -> tuple[DataFrame, dict]:
    """Deduplicate valid vectors by id and checkpoint with ``count`` and ``longest`` (max norm)."""
    is_valid = (
        F.col("vec_id").isNotNull()
        & (F.size("embedding") == dim)
        & is_finite_nonzero("embedding")
    )
    deduped = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    deduped = deduped.agg(F.min("embedding").alias("embedding"))
    max_norm = F.max(l2_norm(F.col("embedding")))
    return checkpoint_with_metrics(deduped, count=F.count("*"), longest=max_norm)


def _sample(df: DataFrame, num_rows: int, size: int, seed: int) -> pa.Table:
    """Sample at most ``size`` of ``num_rows`` rows, ordered deterministically by id hash."""
    id_hash = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(num_rows))
    return (
        df.filter(id_hash < 2 * size + 64)
        .orderBy(id_hash, "vec_id")
        .limit(size)
        .toArrow()
    )


def _top_k_per_query(scores_df: DataFrame, k: int) -> DataFrame:
    """Rank each query's rows and keep the top ``k``. Tasks prune locally before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _estimate_num_probes(
    index_df: DataFrame, lists: _Lists, query_sample: pa.Table, k: int, recall: float
) -> int:
    """Estimate the number of lists to probe to reach ``recall`` on a sample of queries."""
    queries = _embedding_matrix(query_sample)
    query_ids = query_sample["vec_id"].to_numpy()

    def find_exact_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = queries @ to_matrix(batch["embedding"]).T
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            batch_k = min(k, len(batch))
            top_k = np.argpartition(scores, -batch_k)[:, -batch_k:].ravel()
            query_indices = np.repeat(np.arange(len(queries)), batch_k)
            matches = batch.select(["vec_id", "bucket"]).take(top_k)
            matches = matches.append_column("query_id", pa.array(query_indices))
            yield matches.append_column("score", pa.array(scores[query_indices, top_k]))

    scores_df = index_df.mapInArrow(
        find_exact_top_k, "vec_id bigint, bucket int, query_id bigint, score double"
    )
    ground_truth = _top_k_per_query(
        scores_df.filter(F.col("score") > -math.inf), k
    ).toArrow()
    list_ranks = np.argsort(np.argsort(-lists.affinities(queries)))
    probes = (
        1
        + list_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["bucket"].to_numpy()
        ]
    )
    return int(np.quantile(probes, recall, method="higher")) if len(probes) else 1


def _route_queries(
    lists: _Lists,
    sizes: np.ndarray,
    probes: int,
    k: int,
    shard_size: int,
    vectors: pa.Array,
) -> tuple[np.ndarray, pa.Array]:
    """Return the minimum affinity of each query's probed lists, and the shards containing them.

    A query probes additional lists until it has more than ``k`` candidates.
    """
    offsets = lengths_to_offsets(sizes)
    first_shards = offsets[:-1] // shard_size
    shard_counts = np.where(
        sizes > 0, (offsets[1:] - 1) // shard_size - first_shards + 1, 0
    )
    queries = to_matrix(vectors)
    cutoffs = []
    shards = []
    for rows in steps(len(queries), _ROW_BATCH_SIZE):
        for affinities in lists.affinities(queries[rows]):
            order = np.argsort(-affinities)
            probed = order[
                : max(probes, np.searchsorted(np.cumsum(sizes[order]), k + 1) + 1)
            ]
            cutoffs.append(affinities[probed[-1]] - 1e-12)
            shards.append(
                np.unique(expand_ranges(first_shards[probed], shard_counts[probed]))
            )
    return np.array(cutoffs), pa.array(shards)


def _search_shard(
    lists: _Lists, scan: DimensionScan, k: int, query_table: pa.Table, shard: pa.Table
) -> Iterator[tuple]:
    """Yield each query's id with the ids and scores of its top ``k`` matches in one shard."""
    shard = shard.sort_by([("bucket", "ascending"), ("vec_id", "ascending")])
    vectors = _embedding_matrix(shard)
    vec_ids = shard["vec_id"].to_numpy()
    list_ids, starts = np.unique(shard["bucket"].to_numpy(), return_index=True)
    columns = [
        scan.rotated(points) for points in np.split(lists.lifted(vectors), starts[1:])
    ]
    for rows in steps(len(query_table), _ROW_BATCH_SIZE):
        queries = _embedding_matrix(query_table[rows])
        cutoffs = query_table[rows]["cutoff"].to_numpy()
        is_probed = lists.affinities(queries, list_ids) >= cutoffs[:, None]
        masks = scan.nearest(
            scan.rotated(_augment_queries(queries)), columns, is_probed, k + 1
        )
        for query_id, query, mask in zip(
            query_table[rows]["query_id"].to_numpy(), queries, masks
        ):
            candidates = np.flatnonzero(mask & (vec_ids != query_id))
            # Unlike a matrix product, this scores identical vectors the same at any row position.
            scores = (vectors[candidates] * query).sum(axis=1)
            top_k = np.lexsort((vec_ids[candidates], -scores))[:k]
            yield np.full(len(top_k), query_id), vec_ids[candidates[top_k]], scores[
                top_k
            ]


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Return ``(query_id, vec_id, score)`` rows for each query's top ``k`` in each probed shard."""
    modal_dim = F.mode(F.size("embedding"), deterministic=True)
    dim = vectors.filter(is_finite_nonzero("embedding")).agg(modal_dim).first()[0] or 0
    (valid_df, vector_stats), (queries, query_stats) = _prepare_vectors(
        vectors, dim
    ), _prepare_vectors(queries, dim)
    if not vector_stats["count"] or not query_stats["count"]:
        return create_small_df(vectors.sparkSession, _RESULT_SCHEMA)

    sample = _embedding_matrix(
        _sample(valid_df, vector_stats["count"], settings.sample_size, settings.seed)
    )
    num_lists = max(
        1, min(math.isqrt(vector_stats["count"]), len(sample) // _SAMPLES_PER_LIST)
    )
    lists = _Lists.fit(sample, vector_stats["longest"], num_lists)
    index_df = checkpoint(
        derive_columns(
            valid_df,
            "embedding",
            lambda batch: [lists.assign(to_matrix(batch))],
            "bucket int",
            True,
        )
    )
    sizes = np.zeros(len(lists.centroids), int)
    for list_id, size in index_df.groupBy("bucket").count().collect():
        sizes[list_id] = size
    query_sample = _sample(
        queries, query_stats["count"], settings.trial_queries, settings.seed + 1
    )
    probes = _estimate_num_probes(index_df, lists, query_sample, k, settings.recall)

    num_salts = math.ceil(query_stats["count"] / settings.task_queries)
    route = functools.partial(
        _route_queries, lists, sizes, probes, k, settings.shard_size
    )
    routed_df = derive_columns(
        queries, "embedding", route, "cutoff double, to array<bigint>", True
    )
    routed_df = routed_df.select(
        F.explode("to").alias("shard"),
        F.pmod(F.hash("vec_id"), F.lit(num_salts)).alias("lane"),
        F.col("vec_id").alias("query_id"),
        "embedding",
        "cutoff",
    )
    shards_df = with_shards(index_df, sizes, settings.shard_size, F.xxhash64("vec_id"))
    shards_df = shards_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    scan = DimensionScan.plan(
        dim + 1, settings.block_width, settings.significance, settings.seed
    )

    def search_group(query_table: pa.Table, shard: pa.Table) -> pa.Table:
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(query_table) and len(shard):
            results += _search_shard(lists, scan, k, query_table, shard)
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    cogrouped = routed_df.groupBy("shard", "lane").cogroup(
        shards_df.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(search_group, _RESULT_SCHEMA)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``(query_id, rank, vec_id, score)`` rows.

    Both inputs need ``(vec_id, embedding)`` columns; other columns are ignored. Every vector is
    indexed and is a candidate for every query except the one with the same id. Each query gets
    ``k`` results, or all candidates if there are fewer. Scores are exact inner products in double
    precision, and ties are broken by the smaller id.

    Rows are excluded if the id is null, or if the vector is null, is zero, has a null or non-finite
    component, or does not have the most common dimension. Duplicate ids keep the lexicographically
    smallest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    top_k_df = _top_k_per_query(_search(vectors, queries, k, settings), k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")
