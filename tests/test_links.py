"""Tests for link analysis and graph algorithms."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from emberloom.errors import ConvergenceError
from emberloom.jobs import links as jobs
from emberloom.operators import components, paths
from emberloom.operators.components import connected_components
from emberloom.operators.paths import shortest_paths
from emberloom.sources.tables import create_small_df
from tests.support import get_latest_run, rows, settings, write_file, read_output_lines

MALFORMED_LINES = ["5: n/a", "5: 1.0", f"5: {2**63}", "5: 1-2"]


@pytest.fixture
def dump(tmp_path):
    write_file(
        tmp_path / "dump" / "a.txt", "1: 2 2", "3: 3", "4:", "", " : ", *MALFORMED_LINES
    )
    write_file(tmp_path / "dump" / "b.txt", f"+01\t{2**63 - 1}", "2 6")
    return str(tmp_path / "dump")


def test_links_are_validated_and_stored(spark, dump, output):
    assert rows(jobs.load_links(spark, dump, output)) == [
        (1, 2, 3, [2, 2, 2**63 - 1]),
        (2, 1, 1, [6]),
        (3, 1, 1, [3]),
        (4, 1, 0, []),
    ]
    run = get_latest_run(spark, output)
    assert run.rows == {"malformed_lines": 4, "pages": 4, "links": 5}
    assert rows(run.read_table("malformed_lines")) == sorted(
        (line,) for line in MALFORMED_LINES
    )


def test_orphans_exclude_self_linked_pages(spark, dump, output):
    jobs.list_orphans(spark, dump, output)
    assert sorted(read_output_lines(get_latest_run(spark, output), "orphans_text")) == [
        "1",
        "4",
    ]
    assert get_latest_run(spark, output).figures == {"malformed_lines": 4}


def test_top_pages_breaks_ties_by_highest_page_id(spark, dump, output):
    jobs.list_top_pages(spark, dump, output, n=3)
    output_lines = read_output_lines(get_latest_run(spark, output), "top_pages_text")
    assert output_lines == ["2\t2", f"{2**63 - 1}\t1", "6\t1"]


def test_league_ranks_skip_unlinked_members(spark, dump, tmp_path, output, either_way):
    league_path = write_file(
        tmp_path / "league.txt", "2", "3", "3", "6", "4", f"0{2**63 - 1}", "# x", ""
    )
    jobs.rank_league(spark, dump, league_path, output)
    assert sorted(read_output_lines(get_latest_run(spark, output), "ranks_text")) == [
        "2\t2",
        "3\t0",
        "6\t0",
    ]


def test_components_are_written(spark, dump, output):
    jobs.label_components(spark, dump, output)
    output_lines = sorted(
        read_output_lines(get_latest_run(spark, output), "components_text")
    )
    assert output_lines == ["1\t1", "2\t1", "3\t3", "4\t4", "6\t1", f"{2**63 - 1}\t1"]


def test_unreachable_pages_are_written_with_max_int_distance(spark, dump, output):
    assert dict(rows(jobs.measure_distances(spark, dump, 2, output)))[1] is None
    output_lines = sorted(
        read_output_lines(get_latest_run(spark, output), "distances_text")
    )
    assert output_lines[:2] + output_lines[4:5] == ["1\t2147483647", "2\t0", "6\t1"]


def _create_edges_df(spark, isolated_pages, edges):
    self_loops = [(page, page) for page in isolated_pages]
    return create_small_df(
        spark, "src bigint, dst bigint", edges + self_loops
    ).repartition(3)


def _compute_shortest_distances(source, edges):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {source: 0}, [source]
    for page in queue:
        for target in adjacency[page]:
            if target not in distances:
                distances[target] = distances[page] + 1
                queue.append(target)
    return distances


def _generate_skewed_graph(path_length):
    """Return sparse random edges, a third of them from one hub, plus a path with shuffled IDs."""
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    edges += [(7, rng.randrange(60)) for _ in range(150)]
    path = [7, *rng.sample(range(-(2**62), -(2**61)), path_length)]
    return edges + list(zip(path, path[1:]))


def test_connected_components_match_bfs(spark, either_way, small_batches):
    edges = _generate_skewed_graph(500)
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    expected = {999: 999}
    for page in sorted({src for src, _ in undirected_edges}):
        if page not in expected:
            expected |= dict.fromkeys(
                _compute_shortest_distances(page, undirected_edges), page
            )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = connected_components(
            _create_edges_df(spark, [999], edges), max_steps=12, chunk_links=50
        )
        assert rows(result_df) == sorted(expected.items())


def test_connected_components_raises_when_not_converged(spark, small_batches):
    with pytest.raises(ConvergenceError):
        connected_components(
            _create_edges_df(spark, [], _generate_skewed_graph(100)),
            max_steps=1,
            chunk_links=5,
        )


def test_shortest_paths_match_bfs(spark, either_way, small_batches):
    edges = _generate_skewed_graph(25)
    expected_distances = _compute_shortest_distances(7, edges)
    pages = sorted({999, *(page for edge in edges for page in edge)})
    result_df = shortest_paths(
        _create_edges_df(spark, [999], edges), source=7, chunk_links=20
    )
    assert rows(result_df) == [(page, expected_distances.get(page)) for page in pages]


def test_unknown_source_returns_null_distances(spark):
    assert rows(shortest_paths(_create_edges_df(spark, [], [(1, 2)]), source=3)) == [
        (1, None),
        (2, None),
    ]


def test_long_path_converges_quickly_and_is_relaxed_by_later_shortcut(spark):
    edges = [(page, page + 1) for page in range(5000)] + [
        (20, 9000),
        (9000, 900),
        (4000, 3),
    ]
    result_df = shortest_paths(
        _create_edges_df(spark, [], edges), source=0, max_steps=25, chunk_links=1000
    )
    assert rows(result_df) == sorted(_compute_shortest_distances(0, edges).items())


def test_shortest_paths_raises_when_not_converged(spark):
    edges_df = _create_edges_df(spark, [], [(1, 2), (2, 3)])
    assert rows(shortest_paths(edges_df, source=1, max_steps=3)) == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]
    with pytest.raises(ConvergenceError):
        shortest_paths(edges_df, source=1, max_steps=2)


def test_path_spanning_chunks_skips_most_unreachable_edges(spark, monkeypatch):
    rng = random.Random(0)
    processed_counts = []
    original_map_chunks = paths.map_chunks
    path = rng.sample(range(0, 20_000, 2), 17)
    unreachable_pages = range(1, 20_000, 2)
    edges = [
        *zip(path, path[1:]),
        *zip(unreachable_pages, rng.sample(unreachable_pages, len(unreachable_pages))),
    ]

    def spy_map_chunks(df, *args):
        processed_counts.append(df.count())
        return original_map_chunks(df, *args)

    monkeypatch.setattr(paths, "map_chunks", spy_map_chunks)
    result_df = shortest_paths(
        _create_edges_df(spark, [], edges), source=path[0], chunk_links=1000
    )
    assert rows(result_df.dropna()) == sorted(
        _compute_shortest_distances(path[0], edges).items()
    )
    assert processed_counts and max(processed_counts) < len(edges) / 5


def test_chunk_roots_peak_memory_is_under_twice_chunk_size():
    rng = np.random.default_rng(0)
    component_ids = rng.integers(3, size=components.CHUNK_LINKS)
    src, dst = (
        2**40 + component_ids + 3 * rng.integers(50_000, size=(2, len(component_ids)))
    )
    chunk = pa.Table.from_batches(pa.table({"src": src, "dst": dst}).to_batches(10_000))
    tracemalloc.start()
    result = components._chunk_roots(chunk)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    pages = np.union1d(src, dst)
    assert np.array_equal(result["page_id"], pages)
    assert np.array_equal(result["root"], 2**40 + (pages - 2**40) % 3)
    assert peak_bytes < 2 * chunk.nbytes
