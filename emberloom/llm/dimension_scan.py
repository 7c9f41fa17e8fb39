"""A nearest-neighbour scan that prunes most candidates using only some of their dimensions.

After a random rotation, the fraction of any squared distance in the first ``d`` of ``D`` dimensions
follows ``Beta(d / 2, (D - d) / 2)``. A hypothesis test prunes candidates whose partial distance is
too large for the query's current distance threshold (Gao and Long, *High-dimensional approximate
nearest neighbor search with reliable and efficient distance comparison operations*, 2023). Points
are stored in column blocks, so one test covers a whole inverted list (Kuffo et al., *PDX*, 2025).
"""

from dataclasses import dataclass

import numpy as np

# Exceeds the rounding error of a squared distance between unit vectors.
_TOLERANCE = 1e-12
# Above this fraction of active pairs, a dense matrix product is cheaper than gathering the pairs.
_DENSE_FRACTION = 0.15
_GRID_SIZE = 4096

Blocks = list[np.ndarray]


def _beta_quantile(a: float, b: float, probability: float) -> float:
    grid = (np.arange(_GRID_SIZE) + 0.5) / _GRID_SIZE
    log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return (
        np.searchsorted(cumulative_mass, probability * cumulative_mass[-1]) + 1
    ) / _GRID_SIZE


@dataclass(frozen=True)
class DimensionScan:
    """A rotation matrix in column blocks, each with a bound on the cumulative distance fraction."""

    rotation: Blocks
    bounds: list[float]

    @classmethod
    def plan(
        cls, dim: int, block_width: int, significance: float, seed: int
    ) -> "DimensionScan":
        """Build a scan whose false pruning probability is at most ``significance`` per test."""
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]
        blocks = np.array_split(rotation, max(1, dim // block_width), axis=1)
        prefix_dims = np.cumsum([block.shape[1] for block in blocks[:-1]])
        bounds = [
            _beta_quantile(d / 2, (dim - d) / 2, 1 - significance) for d in prefix_dims
        ]
        return cls(blocks, [*bounds, 1.0])

    def rotated(self, points: np.ndarray) -> Blocks:
        return [points @ block for block in self.rotation]

    def distances(
        self, queries: Blocks, points: Blocks, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from queries to points, with infinity for pruned pairs."""
        partial_distances = np.zeros((len(thresholds), len(points[0])))
        active = np.ones(partial_distances.shape, bool)
        for query_block, point_block, bound in zip(queries, points, self.bounds):
            if np.count_nonzero(active) > _DENSE_FRACTION * active.size:
                partial_distances -= 2 * query_block @ point_block.T
                partial_distances += np.vecdot(query_block, query_block)[
                    :, None
                ] + np.vecdot(point_block, point_block)
            else:
                query_idx, point_idx = np.nonzero(active)
                diffs = query_block[query_idx] - point_block[point_idx]
                partial_distances[query_idx, point_idx] += np.vecdot(diffs, diffs)
            active &= partial_distances <= bound * thresholds[:, None] + _TOLERANCE
        return np.where(active, partial_distances, np.inf)

    def nearest(
        self,
        queries: Blocks,
        inverted_lists: list[Blocks],
        probe_mask: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a mask of each query's ``k`` nearest points in its probed lists, including ties.

        A query's threshold is its ``k``-th smallest distance so far and tightens from list to list.
        """
        top_k = np.full((len(probe_mask), k), np.inf)
        list_distances = []
        for points, query_mask in zip(inverted_lists, probe_mask.T):
            list_distances.append(np.full((len(probe_mask), len(points[0])), np.inf))
            query_blocks = [block[query_mask] for block in queries]
            list_distances[-1][query_mask] = distances = self.distances(
                query_blocks, points, top_k[query_mask, -1]
            )
            top_k[query_mask] = np.partition(
                np.hstack([top_k[query_mask], distances]), k - 1
            )[:, :k]
        distances = np.hstack(list_distances)
        return np.isfinite(distances) & (distances <= top_k[:, -1:] + _TOLERANCE)
