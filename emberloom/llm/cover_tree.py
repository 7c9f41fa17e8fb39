"""Cover trees on the unit sphere, with dual-tree traversal for similarity search.

Based on Beygelzimer et al., *Cover trees for nearest neighbor* (2006), and Curtin et al.,
*Tree-independent dual-tree algorithms* (2013). The distance between unit vectors is
``sqrt(2 - 2 * cosine)``, a metric, so a minimum cosine similarity maps to a maximum distance.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from emberloom.llm.arrays import lengths_to_offsets, expand_ranges, steps

# Exceeds the rounding error of a distance. Bounds only accept or prune pairs beyond this margin.
TOLERANCE = 1e-6
_NODE_BATCH_SIZE = 128


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily pick centres over ``radius`` apart and return each point's first covering centre."""
    min_cosine = 1 - radius**2 / 2
    centres = np.arange(len(points))
    uncovered = np.ones(len(points), bool)
    for centre, point in enumerate(points):
        if uncovered[centre]:
            covered = uncovered[centre:] & (points[centre:] @ point >= min_cosine)
            centres[centre:][covered] = centre
            uncovered[centre:][covered] = False
    return centres


def _next_level(points: np.ndarray, covering_radius: float) -> np.ndarray:
    """Return the first :func:`_build_epsilon_net` (radius 1, 1/2, 1/4, ...) that splits a node."""
    radius = 2.0 ** math.floor(math.log2(max(covering_radius, TOLERANCE)))
    while radius > TOLERANCE:
        if (centres := _build_epsilon_net(points, radius)).any():
            return centres
        radius /= 2
    return np.arange(len(points))


class CoverTree(NamedTuple):
    """An array-backed cover tree over unit vectors; node 0 is the root.

    ``points`` holds the input rows permuted by ``order``. Each node covers ``size`` consecutive
    points from ``start``, all within ``radius`` of the first, which is its centre. A node's first
    child shares that centre, and a leaf is its own only child.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        order = np.arange(len(points))
        spans, node_attrs = [(0, len(points))], []
        while len(node_attrs) < len(spans):
            start, size = spans[len(node_attrs)]
            if size == 1:
                node_attrs.append((0.0, len(node_attrs), 1))
                continue
            members = order[start : start + size]
            node_points = points[members]
            radius = np.linalg.norm(node_points - node_points[0], axis=1).max()
            centres = _next_level(node_points, radius)
            members[:] = members[np.argsort(centres, kind="stable")]
            child_sizes = np.unique(centres, return_counts=True)[1]
            node_attrs.append((radius, len(spans), len(child_sizes)))
            spans += zip(start + lengths_to_offsets(child_sizes), child_sizes)
        return cls(
            points[order], order, *map(np.array, (*zip(*spans), *zip(*node_attrs)))
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.start[nodes]]

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all children of ``nodes`` and the index of each child's parent in ``nodes``."""
        counts = self.child_count[nodes]
        return expand_ranges(self.first_child[nodes], counts), np.repeat(
            np.arange(len(nodes)), counts
        )


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple]:
    """Yield arrays of left and right nodes whose point pairs all have ``cosine >= threshold``.

    Each matching point pair is covered by exactly one node pair. A node pair is pruned when its
    bounding balls are too far apart, accepted when even its farthest points are close enough, and
    otherwise expanded to its children. Two leaves are compared directly by cosine similarity.
    """
    max_distance = chord_distance(threshold)
    root = np.zeros(1, int)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_nodes, right_nodes, active = stack.pop()
        cosines = left.centres(left_nodes) @ right.centres(right_nodes).T
        distances = chord_distance(cosines)
        radii = left.radius[left_nodes, None] + right.radius[right_nodes]
        is_leaf = left.size[left_nodes] == 1
        is_leaf_pair = is_leaf[:, None] & (right.size[right_nodes] == 1)
        matched = active & np.where(
            is_leaf_pair,
            cosines >= threshold,
            distances + radii < max_distance - TOLERANCE,
        )
        if matched.any():
            left_idx, right_idx = np.nonzero(matched)
            yield left_nodes[left_idx], right_nodes[right_idx]

        active = (
            active
            & ~matched
            & ~is_leaf_pair
            & (distances - radii <= max_distance + TOLERANCE)
        )
        has_candidates = active.any(axis=1)
        # Expand each internal node against its own candidates, and all leaves as one group.
        groups = [
            *np.flatnonzero(has_candidates & ~is_leaf)[:, None],
            np.flatnonzero(has_candidates & is_leaf),
        ]
        for group in filter(len, groups):
            candidates = np.flatnonzero(active[group].any(axis=0))
            left_children, left_parents = left.children(left_nodes[group])
            right_children, right_parents = right.children(right_nodes[candidates])
            for batch in steps(len(left_children), _NODE_BATCH_SIZE):
                child_active = active[group[left_parents[batch]]][
                    :, candidates[right_parents]
                ]
                stack.append((left_children[batch], right_children, child_active))
