"""Tests for cover trees and the exact near-duplicate join, using brute force as a reference."""

import numpy as np
import pytest

from emberloom.llm.cover_tree import CoverTree, find_similar_node_pairs
from emberloom.llm.embedding_duplicates import find_embedding_duplicates
from emberloom.llm.queries import EMBEDDING_CLASSES_SQL, embedding_classes
from emberloom.llm.vectors import directions
from tests.llm.corpus import embeddings, find_component_ids, with_extra_columns
from tests.support import assert_matches_sql, rows


def generate_clustered_points(seed: int, num_points: int, num_dims: int) -> np.ndarray:
    """Generate clustered points, with noise from zero to well beyond the duplicate threshold."""
    rng = np.random.default_rng(seed)
    centres = directions(np.random.default_rng(0).normal(size=(12, num_dims)))
    noise_scales = (
        rng.choice([0, 1e-9, 1e-3, 0.05, 0.14, 0.5], size=(num_points, 1))
        / num_dims**0.5
    )
    return centres[rng.integers(12, size=num_points)] + noise_scales * rng.normal(
        size=(num_points, num_dims)
    )


def members(tree: CoverTree, node: int) -> np.ndarray:
    return tree.order[tree.start[node] : tree.start[node] + tree.size[node]]


@pytest.mark.parametrize("width", [1, 3, 64])
def test_tree_satisfies_nesting_covering_and_separation_invariants(width):
    points = directions(generate_clustered_points(1, 400, width))
    tree = CoverTree.build(points)
    for node in np.flatnonzero(tree.size > 1):
        children, _ = tree.children(np.array([node]))
        centres = tree.centres(children)
        member_indices = members(tree, node)
        assert np.array_equal(
            np.concatenate([members(tree, child) for child in children]), member_indices
        )
        assert (
            np.linalg.norm(points[member_indices] - centres[0], axis=1).max()
            == tree.radius[node]
        )
        if tree.radius[node] > 1e-5:
            level_radius = 2.0 ** (np.ceil(np.log2(tree.radius[node])) - 1)
            distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(
                len(centres)
            )
            assert tree.radius[children].max() <= level_radius < distances.min()


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, 0.98), (5, 0.5), (64, 0.98), (8, -0.2)]
)
def test_traversal_yields_each_similar_pair_once(width, threshold):
    left_points = directions(generate_clustered_points(1, 500, width))
    right_points = directions(generate_clustered_points(2, 300, width))
    left_tree = CoverTree.build(left_points)
    right_tree = CoverTree.build(right_points)
    pair_counts = np.zeros((500, 300), int)
    for pairs in find_similar_node_pairs(left_tree, right_tree, threshold):
        for left_node, right_node in zip(*pairs):
            pair_counts[
                np.ix_(members(left_tree, left_node), members(right_tree, right_node))
            ] += 1
    assert np.array_equal(pair_counts, left_points @ right_points.T >= threshold)


def test_tight_clusters_yield_one_node_pair_each():
    noise = np.random.default_rng(0).normal(0, 1e-3, (1000, 10))
    tree = CoverTree.build(directions(np.tile(np.eye(10), (100, 1)) + noise))
    assert (
        sum(
            len(left_nodes)
            for left_nodes, _ in find_similar_node_pairs(tree, tree, 0.98)
        )
        == 10
    )


@pytest.mark.parametrize("cell_size", [5, 4096])
def test_components_and_link_counts_match_brute_force(spark, request, cell_size):
    if cell_size == 5:
        request.getfixturevalue("no_broadcast")
    angles = np.arange(40) * 0.15
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 4)))
    points = np.vstack([generate_clustered_points(3, 460, 6), 7 * chain]).astype(
        np.float32
    )
    labels = np.r_[np.arange(100) % 3, np.zeros(400, int)]
    ids = np.random.default_rng(4).permutation(500).tolist()
    unit_vectors = directions(points)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = find_component_ids(ids, [np.flatnonzero(row) for row in adjacency])
    expected = zip(
        ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids)
    )

    vectors_df = embeddings(spark, list(zip(ids, points.tolist(), labels.tolist())))
    result_df = find_embedding_duplicates(vectors_df, cell_size=cell_size).drop(
        "embedding", "label"
    )
    assert rows(result_df) == sorted(expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf]] * 2
    input_rows = [
        (10 + index, vector, 1) for index, vector in enumerate(invalid_vectors)
    ]
    input_rows += [
        (1, [1, 0], 1),
        (1, [1, 0], 1),
        (2, [1, -0.0], 1),
        (None, [3e38, 0], 1),
    ]
    input_rows += [
        (3, [1, 0], None),
        (4, [1, 0], None),
        (5, [1, 0], 2),
        (6, [1, 0, 0], 1),
    ]
    vectors_df = with_extra_columns(
        embeddings(spark, input_rows), "key", "kept", "vertex", "row"
    )
    result_df = find_embedding_duplicates(vectors_df).filter("key = 'key'")
    assert rows(result_df.select("vec_id", "n_links", "component_id", "kept")) == [
        (None, 3, 1, False),
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        *[(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, *range(10, 22))],
    ]
    assert find_embedding_duplicates(vectors_df.limit(0)).count() == 0


def test_supplied_embedding_classes_match_reference_sql(spark, supplied):
    assert_matches_sql(
        embedding_classes(spark, supplied), EMBEDDING_CLASSES_SQL, supplied
    )
