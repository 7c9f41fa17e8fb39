"""Single-source shortest paths over links ``(src, dst)``, which may contain duplicates.

While the frontier is dense, each step is a join that advances it by one hop. However, link graphs
have long, sparse tails, where one step per hop would take thousands of jobs. Once the frontier is
sparse, links into finalized pages are pruned and the rest are range-partitioned by source into
chunks. Each step then reads only the chunks that contain a frontier page and relaxes their links
to a fixed point. The search ends when no distance improves.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.errors import ConvergenceError
from emberloom.functions.matrices import to_list_array
from emberloom.operators.joins import FactTable, join_dimension
from emberloom.operators.link_chunks import CHUNK_LINKS, map_chunks, index_vertices
from emberloom.session import checkpoint, checkpoint_with_metrics, make_unique_path
from emberloom.sources.tables import create_small_df

# The frontier is sparse once reached pages outnumber it by more than this factor.
_SPARSITY_FACTOR = 10
_INFINITE_DISTANCE = 2**31 - 1
_DISTANCES_SCHEMA = "page_id bigint, distance int"


class _SearchState(NamedTuple):
    """The shortest known ``(page_id, distance)`` rows, and whether the last step ``improved`` each.

    ``nearest`` is the minimum improved distance. All distances up to that value are final.
    """

    pages: DataFrame
    reached: int
    improved: int
    nearest: int | None

    def merged_with(self, candidates: DataFrame) -> Self:
        """Merge in candidate distances, keeping the minimum for each page."""
        current = self.pages.selectExpr("page_id", "distance", "distance AS before")
        by_page = current.unionByName(candidates, allowMissingColumns=True).groupBy(
            "page_id"
        )
        min_distance = F.min("distance")
        improved = ~F.min("distance").eqNullSafe(F.min("before"))
        pages, metrics = checkpoint_with_metrics(
            by_page.agg(min_distance.alias("distance"), improved.alias("improved")),
            reached=F.count("*"),
            improved=F.count_if("improved"),
            nearest=F.min(F.when(F.col("improved"), F.col("distance"))),
        )
        return type(self)(pages, **metrics)

    def mark(self, links: FactTable, how: str) -> DataFrame:
        """Join links to the frontier on ``src``, adding each newly improved ``distance``."""
        frontier = self.pages.filter("improved").selectExpr(
            "page_id AS src", "distance"
        )
        return links.join(frontier, how, self.improved)


def _relax_chunk(chunk: pa.Table) -> pa.RecordBatch:
    """Relax a chunk's links to a fixed point, starting from sources with a known ``distance``."""
    vertices, sources, targets = index_vertices(chunk)
    out_degrees = np.bincount(sources, minlength=len(vertices))
    adjacency = to_list_array(targets[np.argsort(sources)], out_degrees)
    distances = np.full(len(vertices), _INFINITE_DISTANCE, dtype=np.int32)
    distances[sources] = chunk["distance"].fill_null(_INFINITE_DISTANCE).to_numpy()
    frontier = np.flatnonzero(distances < _INFINITE_DISTANCE)
    while len(frontier):
        neighbours = adjacency.take(frontier).flatten().to_numpy()
        prev_distances = distances[neighbours]
        np.minimum.at(
            distances,
            neighbours,
            np.repeat(distances[frontier] + 1, out_degrees[frontier]),
        )
        frontier = np.unique(neighbours[distances[neighbours] < prev_distances])
    reached = distances < _INFINITE_DISTANCE
    return pa.record_batch(
        {"page_id": vertices[reached], "distance": distances[reached]}
    )


class _ActiveLinks(NamedTuple):
    """Stored links ``(src, dst, chunk)``, with each chunk's id and min/max source id."""

    stored: DataFrame
    numbers: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, links: DataFrame, state: _SearchState, chunk_links: int) -> Self:
        """Prune links into finalized pages and write the rest, range-partitioned by source."""
        finalized = state.pages.filter(F.col("distance") <= state.nearest).selectExpr(
            "page_id AS dst"
        )
        remaining = join_dimension(
            links.filter("src <> dst"), finalized, "dst", "left_anti", state.reached
        )
        remaining, metrics = checkpoint_with_metrics(
            remaining.distinct(), links=F.count("*")
        )
        partitioned = remaining.repartitionByRange(
            metrics["links"] // chunk_links + 1, "src", "dst"
        )
        chunks = partitioned.withColumn("chunk", F.spark_partition_id())
        path = make_unique_path(links.sparkSession, "open-links")
        chunks.write.parquet(path, partitionBy="chunk")
        stored = links.sparkSession.read.schema(chunks.schema).parquet(path)
        bounds = (
            stored.groupBy("chunk")
            .agg(F.min("src"), F.max("src"))
            .toArrow()
            .sort_by("chunk")
        )
        return cls(stored, *(column.to_numpy() for column in bounds.columns))

    def near(self, state: _SearchState) -> FactTable:
        """Return links from chunks whose range contains a frontier page, pruning other chunks."""
        stored, chunk_ids, min_src, max_src = self

        def find_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pages = np.sort(batch["page_id"].to_numpy())
                has_page = np.searchsorted(pages, min_src) < np.searchsorted(
                    pages, max_src, "right"
                )
                yield pa.record_batch({"chunk": chunk_ids[has_page]})

        if len(chunk_ids) > 1:
            matched = (
                state.pages.filter("improved")
                .select("page_id")
                .mapInArrow(find_chunks, "chunk int")
            )
            matched_ids = matched.distinct().toArrow()["chunk"].to_pylist()
            stored = stored.filter(F.col("chunk").isin(matched_ids))
        return FactTable(stored.drop("chunk"), "src")


def _compute_distances(
    links: FactTable, source: int, max_steps: int | None, chunk_links: int
) -> list[DataFrame]:
    """Return DataFrames whose union includes the shortest distance to every reachable page."""
    spark = links.frame.sparkSession
    source_df = create_small_df(
        spark, f"{_DISTANCES_SCHEMA}, improved boolean", [(source, 0, True)]
    )
    state = _SearchState(source_df, reached=1, improved=1, nearest=0)
    active_links = None
    snapshots = []
    snapshot_rows = 0
    steps = 0
    while state.improved:
        if steps == max_steps:
            raise ConvergenceError(f"Distances still shrink after {max_steps} steps.")
        is_sparse = snapshot_rows + state.reached > _SPARSITY_FACTOR * state.improved
        # Waiting for the reached page count to double keeps the number of prunes logarithmic.
        if is_sparse and state.reached > snapshot_rows:
            active_links = _ActiveLinks.of(links.frame, state, chunk_links)
            links = FactTable(active_links.stored.drop("chunk"), "src")
            snapshots.append(state.pages)
            snapshot_rows += state.reached
            state = state._replace(
                pages=state.pages.filter(F.col("distance") >= state.nearest)
            )
        if is_sparse:
            chunk_distances = state.mark(active_links.near(state), "left")
            candidates = map_chunks(
                chunk_distances, _relax_chunk, _DISTANCES_SCHEMA, chunk_links
            )
        else:
            frontier_links = state.mark(links, "inner")
            candidates = frontier_links.selectExpr(
                "dst AS page_id", "distance + 1 AS distance"
            )
        state, steps = state.merged_with(candidates), steps + 1
    return [pages.drop("improved") for pages in (*snapshots, state.pages)]


def shortest_paths(
    links: DataFrame,
    source: int,
    max_steps: int | None = None,
    chunk_links: int = CHUNK_LINKS,
) -> DataFrame:
    """Return ``(page_id, distance)``: the fewest hops from ``source``, or null if unreachable.

    Vertices are derived from the link endpoints, so an isolated page needs a self-loop to appear.
    """
    links = checkpoint(links.selectExpr("bigint(src)", "bigint(dst)"))
    vertices = links.selectExpr(
        "explode(array(src, dst)) AS page_id", "int(NULL) AS distance"
    )
    distance_dfs = _compute_distances(
        FactTable(links, "src"), source, max_steps, chunk_links
    )
    by_page = functools.reduce(DataFrame.union, distance_dfs, vertices).groupBy(
        "page_id"
    )
    is_vertex = F.bool_or(F.isnull("distance"))
    min_distances = by_page.agg(
        F.min("distance").alias("distance"), is_vertex.alias("is_vertex")
    )
    return min_distances.filter("is_vertex").drop("is_vertex")
