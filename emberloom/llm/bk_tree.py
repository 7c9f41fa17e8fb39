"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), vectorized level by level."""

from typing import NamedTuple

import numpy as np

from emberloom.llm.arrays import expand_ranges

BITS = 64
_NUM_DISTANCES = BITS + 1


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits in each pair of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """A BK-tree of fingerprints in breadth-first order, with children keyed by distance to parent.

    ``edges[i]`` is ``65 * parent + distance`` for node ``i + 1``. Edges are sorted in ascending
    order, so a node's children within a distance range are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "BKTree":
        """Bulk-load a tree from distinct values, equivalent to inserting them in order."""
        levels = [values[:1]]
        edges = [np.empty(0, np.int64)]
        level_start = 0
        pending = values[1:]
        parents = np.zeros(len(values) - 1, np.int64)
        while len(pending):
            keys = _NUM_DISTANCES * (level_start + parents) + hamming_distance(
                pending, levels[-1][parents]
            )
            new_edges, inserted, parents = np.unique(
                keys, return_index=True, return_inverse=True
            )
            level_start += len(levels[-1])
            levels.append(pending[inserted])
            edges.append(new_edges)
            pending = np.delete(pending, inserted)
            parents = np.delete(parents, inserted)
        return cls(np.concatenate(levels), np.concatenate(edges))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs with Hamming distance at most ``radius``.

        By the triangle inequality, a query at distance ``d`` from a node only needs to follow the
        edges from ``d - radius`` to ``d + radius``.
        """
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = [(query_ids[:0], nodes[:0])]
        while len(query_ids):
            distances = hamming_distance(queries[query_ids], self.values[nodes])
            is_match = distances <= radius
            matches.append((query_ids[is_match], nodes[is_match]))
            min_keys = _NUM_DISTANCES * nodes + np.maximum(distances - radius, 0)
            max_keys = _NUM_DISTANCES * nodes + np.minimum(distances + radius, BITS)
            starts = np.searchsorted(self.edges, min_keys)
            counts = np.searchsorted(self.edges, max_keys, "right") - starts
            query_ids = np.repeat(query_ids, counts)
            nodes = expand_ranges(starts + 1, counts)
        return tuple(map(np.concatenate, zip(*matches)))
