"""Tests for approximate maximum inner product search against exact search."""

from collections import defaultdict

import numpy as np
import pytest

from emberloom.llm.dimension_scan import DimensionScan
from emberloom.llm.neighbours import SearchSettings, nearest_neighbours
from emberloom.llm.queries import embedding_neighbours
from emberloom.llm.vectors import directions
from tests.llm.corpus import embeddings, read_table_rows, with_extra_columns
from tests.support import rows


def recall(neighbours: list[tuple], vectors: dict[int, np.ndarray], k: int) -> float:
    """Return recall@k, asserting that the query IDs, ranks and scores are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    results = defaultdict(list)
    for query_id, rank, vec_id, score in neighbours:
        assert score == pytest.approx(
            np.dot(np.double(vectors[query_id]), vectors[vec_id]), abs=1e-12
        )
        results[query_id].append((-score, vec_id, rank))
    assert sorted(results) == sorted(ids[ids % 20 == 0])
    hits = 0
    for query_id, result in results.items():
        assert [rank for *_, rank in sorted(result)] == list(range(1, k + 1))
        ranked = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            {vec_id for _, vec_id, _ in result} & set(ranked[ranked != query_id][:k])
        )
    return hits / (k * len(results))


def test_scan_prunes_distant_points_with_high_recall():
    rng = np.random.default_rng(0)
    scan = DimensionScan.plan(64, 16, 0.002, seed=0)
    queries, points = (directions(rng.normal(size=(count, 64))) for count in (50, 4000))
    exact = 2 - 2 * queries @ points.T
    for thresholds in np.quantile(exact, 0.01, axis=1), exact.min(axis=1):
        actual = scan.distances(scan.rotated(queries), scan.rotated(points), thresholds)
        assert np.isfinite(actual[exact <= thresholds[:, None]]).mean() >= 0.98
        assert actual[np.isfinite(actual)] == pytest.approx(exact[np.isfinite(actual)])
        subset = scan.distances(
            scan.rotated(queries)[:3], scan.rotated(points)[:3], thresholds
        )
        assert np.isinf(subset).mean() > 0.7


@pytest.mark.parametrize("kind", ["even", "uneven lengths", "a third are copies"])
def test_recall_across_shards_and_query_batches(spark, kind):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(4000, 48))
    if kind == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (4000, 1))
    elif kind == "a third are copies":
        points[::3] = points[0]
    points = points.astype(np.float32)
    vectors_df = embeddings(
        spark, [(n, point, 0) for n, point in enumerate(points.tolist())]
    )
    settings = SearchSettings(
        sample_size=1000, trial_queries=60, shard_size=500, task_queries=70
    )
    actual = rows(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
        )
    )
    assert recall(actual, dict(enumerate(points)), 10) >= 0.92


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1], [1, 1, 1]]
    data = [(10 + i, vector, None) for i, vector in enumerate(invalid_vectors)]
    data += [
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (3, [2, 5], 0),
        (2, [2, -5], None),
        (None, [9, 9], 0),
    ]
    data += [(4, [-1, 0], 0), (4, [7, 0], 0)]
    vectors_df = with_extra_columns(
        embeddings(spark, data), "score", "rank", "bucket", "query_id"
    )
    queries_df = vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    assert rows(nearest_neighbours(vectors_df, queries_df, 5)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert nearest_neighbours(queries_df, queries_df, 5).count() == 0
    assert nearest_neighbours(vectors_df.limit(0), queries_df, 5).count() == 0
    assert nearest_neighbours(vectors_df, queries_df.limit(0), 5).count() == 0


def test_recall_on_supplied_embeddings(spark, supplied):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(supplied, "embeddings")
    }
    neighbours_df = embedding_neighbours(spark, supplied)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(rows(neighbours_df), vectors, 20) >= 0.92
