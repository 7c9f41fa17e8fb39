"""Connected components of a graph of ``(src, dst)`` links, which may contain duplicates.

The vertices are the link endpoints. Represent an isolated page as a self-loop to include it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberloom.errors import ConvergenceError
from emberloom.operators.joins import join_dimension
from emberloom.operators.link_chunks import CHUNK_LINKS, map_chunks, index_vertices
from emberloom.operators.links import in_degree
from emberloom.session import checkpoint, checkpoint_with_metrics

# Merging copies the links several times, so each chunk is merged in batches.
_MERGE_BATCH_SIZE = 2**19


class _ContractionLevel(NamedTuple):
    """The ``(page_id, label)`` of every vertex at one level of the graph contraction."""

    labels: DataFrame
    vertices: int


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge new links into ``roots`` and return the smallest index reachable from each vertex."""
    parent = roots.copy()
    src = roots[src]
    dst = roots[dst]
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent


def _chunk_roots(chunk: pa.Table) -> pa.RecordBatch:
    """Map each vertex in a chunk of links to the smallest vertex reachable within that chunk."""
    vertices, src, dst = index_vertices(chunk)
    roots = np.arange(len(vertices), dtype=src.dtype)
    for start in range(0, len(src), _MERGE_BATCH_SIZE):
        batch_slice = slice(start, start + _MERGE_BATCH_SIZE)
        roots = merge_roots(roots, src[batch_slice], dst[batch_slice])
    return pa.record_batch({"page_id": vertices, "root": vertices[roots]})


def _contract(links: DataFrame, chunk_links: int) -> DataFrame:
    """Return each vertex's per-chunk roots and their minimum as ``(page_id, root, label)``."""
    stars = map_chunks(links, _chunk_roots, "page_id bigint, root bigint", chunk_links)
    stars = stars.repartition("page_id").distinct()
    return stars.withColumn("label", F.min("root").over(Window.partitionBy("page_id")))


def _links_between_roots(stars: DataFrame) -> DataFrame:
    """Build bidirectional links between roots that share a vertex, sorted by source.

    Range partitioning on both endpoints colocates a vertex's links while still splitting those of
    a high-degree vertex across partitions.
    """
    pairs = (
        stars.filter(F.col("root") != F.col("label")).select("root", "label").distinct()
    )
    bidirectional = pairs.selectExpr("stack(2, root, label, label, root) AS (src, dst)")
    return bidirectional.repartitionByRange("src", "dst").sortWithinPartitions("src")


def _resolve_labels(levels: list[_ContractionLevel]) -> DataFrame:
    """Propagate final labels from the later contraction levels back to the first."""
    first, *remaining = levels
    if not remaining:
        return first.labels
    resolved = (
        checkpoint(_resolve_labels(remaining))
        if len(remaining) > 1
        else remaining[0].labels
    )
    label_lookup = resolved.toDF("label", "final")
    joined = join_dimension(
        first.labels, label_lookup, "label", "left", remaining[0].vertices
    )
    return joined.select("page_id", F.coalesce("final", "label").alias("label"))


def connected_components(
    links: DataFrame, max_steps: int = 100, chunk_links: int = CHUNK_LINKS
) -> DataFrame:
    """Return ``(page_id, component)`` rows, identifying each component by its smallest vertex id.

    Links are treated as undirected. Tasks contract bounded chunks of links into star graphs before
    any shuffle, so a high-degree vertex produces one row per chunk. Only the roots of overlapping
    stars form the next, smaller graph, and long paths shrink geometrically (based on Lulli et al.,
    2015). Labels are then propagated back from the last graph to the first.
    """
    graph = links.selectExpr("bigint(src)", "bigint(dst)")
    is_min_root = F.col("root") == F.col("label")
    levels = []
    for _ in range(max_steps):
        stars, counts = checkpoint_with_metrics(
            _contract(graph, chunk_links),
            roots=F.count("*"),
            vertices=F.count_if(is_min_root),
        )
        levels.append(
            _ContractionLevel(
                stars.filter(is_min_root).drop("root"), counts["vertices"]
            )
        )
        if counts["roots"] == counts["vertices"]:
            return _resolve_labels(levels).withColumnRenamed("label", "component")
        graph = _links_between_roots(stars)
    raise ConvergenceError(f"Components still merge after {max_steps} steps.")


def summarize_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(component, pages, links, orphans, top_page)`` for each component.

    ``top_page`` is the page with the highest in-degree, with ties going to the highest id.
    """
    has_in_links = F.col("in_links").isNotNull()
    degrees = components.join(in_degree(links), "page_id", "left")
    return degrees.groupBy("component").agg(
        F.count("*").alias("pages"),
        F.coalesce(F.sum("in_links"), F.lit(0)).alias("links"),
        F.count_if(~has_in_links).alias("orphans"),
        F.max(F.when(has_in_links, F.struct("in_links", "page_id")))["page_id"].alias(
            "top_page"
        ),
    )
