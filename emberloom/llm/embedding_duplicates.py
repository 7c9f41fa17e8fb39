"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. Each label's distinct vectors are sorted by the signs of
their components and split into cells of bounded size, so a large label never lands in one task.
Each cell gets a cover tree. Spark joins the roots whose bounding balls are within the distance
threshold, and tasks traverse those tree pairs. They emit a link count and one edge per vector
instead of every matching pair.

Pruning works well on clustered vectors. If vectors are spread uniformly over many dimensions, no
cell pair can be pruned, and the cost is quadratic in the size of a label.
"""

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberloom.functions.matrices import to_matrix
from emberloom.llm.arrays import lengths_to_offsets, expand_ranges
from emberloom.llm.classes import duplicate_groups, with_component_ids
from emberloom.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_node_pairs,
)
from emberloom.llm.frames import ROW, unwrap_rows, wrap_rows
from emberloom.llm.vectors import directions, is_finite_nonzero, l2_norm
from emberloom.operators.components import merge_roots
from emberloom.operators.joins import join_dimension
from emberloom.session import checkpoint

CELL_SIZE = 4096
_SORT_KEY_SIGN_BITS = 32
_ROOTS_PER_SALT = 64


class _Cell(NamedTuple):
    """A cover tree with the vertex id and row count of each of its points."""

    tree: CoverTree
    vertices: np.ndarray
    copies: np.ndarray

    @classmethod
    def load(cls, serialized: pa.Scalar) -> "_Cell":
        tree, vertices, copies = pickle.loads(serialized.as_buffer())
        return cls(CoverTree(*tree), vertices, copies)

    def dump(self) -> bytes:
        return pickle.dumps((tuple(self.tree), self.vertices, self.copies))

    def node_copies(self) -> np.ndarray:
        """Return the number of input rows in each node's subtree."""
        offsets = lengths_to_offsets(self.copies)
        return offsets[self.tree.start + self.tree.size] - offsets[self.tree.start]


def _content_key() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row cannot be compared."""
    hashes = (F.hex(F.xxhash64(F.lit(seed), "label", "embedding")) for seed in range(2))
    is_comparable = F.col("label").isNotNull() & is_finite_nonzero("embedding")
    return F.when(is_comparable, F.concat_ws(":", *hashes))


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors within each label and assign nearby vertex ids to similar vectors."""
    blocking_key = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    keyed = vectors.select(
        _content_key().alias("key"), blocking_key.alias("peers"), "embedding", "vec_id"
    )
    distinct = keyed.filter("key IS NOT NULL").groupBy("key", "peers", "embedding")
    distinct = distinct.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    signs = F.transform(F.slice("embedding", 1, _SORT_KEY_SIGN_BITS), lambda x: x > 0)
    sort_keys = ("peers", "signs", "key")
    ordered = distinct.withColumn("signs", signs).repartitionByRange(*sort_keys)
    ordered = ordered.sortWithinPartitions(*sort_keys).drop("signs")
    return checkpoint(ordered.withColumn("vertex", F.monotonically_increasing_id()))


def _build_cover_tree(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vertex")
    tree = CoverTree.build(directions(to_matrix(rows["embedding"].combine_chunks())))
    vertices, copies = (
        rows[name].to_numpy()[tree.order] for name in ("vertex", "copies")
    )
    root = {"centre": [tree.points[0]], "radius": tree.radius[:1]}
    serialized = _Cell(tree, vertices, copies).dump()
    return pa.table(
        {"peers": rows["peers"][:1], "cell": vertices[:1], **root, "tree": [serialized]}
    )


def _candidate_tree_pairs(cells: DataFrame, threshold: float) -> DataFrame:
    """Return ``(tree, other_tree)`` pairs that may contain matches; null marks a self-pair."""
    num_salts = F.ceil(F.count("*").over(Window.partitionBy("peers")) / _ROOTS_PER_SALT)
    roots = cells.drop("tree").withColumn("salts", num_salts)
    left = roots.withColumn("salt", F.pmod(F.xxhash64("cell"), "salts"))
    right = roots.select(
        "peers",
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        F.struct("cell", "centre", "radius").alias("other"),
    )
    distance = l2_norm(F.zip_with("centre", "other.centre", lambda x, y: x - y))
    in_range = (
        distance - F.col("radius") - F.col("other.radius")
        <= float(chord_distance(threshold)) + TOLERANCE
    )
    pairs = left.join(right, ["peers", "salt"]).filter(
        F.expr("cell < other.cell") & in_range
    )
    trees = cells.select("cell", "tree")
    pairs = pairs.select("cell", F.col("other.cell").alias("other_cell")).join(
        trees, "cell"
    )
    pairs = pairs.join(trees.toDF("other_cell", "other_tree"), "other_cell")
    return pairs.select("tree", "other_tree").union(trees.select("tree", F.lit(None)))


def _compare_cells(left: _Cell, right: _Cell, threshold: float) -> pa.RecordBatch:
    """Return the local component root and link count of each vertex matched between two cells."""
    cells = [left] if right is left else [left, right]
    vertices = np.concatenate([cell.vertices for cell in cells])
    right_offset = len(vertices) - len(right.vertices)
    left_copies = left.node_copies()
    right_copies = right.node_copies()
    left_degrees = np.zeros_like(left_copies)
    right_degrees = np.zeros_like(right_copies)
    roots = np.arange(len(vertices))
    for left_nodes, right_nodes in find_similar_node_pairs(
        left.tree, right.tree, threshold
    ):
        np.add.at(left_degrees, left_nodes, right_copies[right_nodes])
        np.add.at(right_degrees, right_nodes, left_copies[left_nodes])
        roots = merge_roots(
            roots,
            left.tree.start[left_nodes],
            right_offset + right.tree.start[right_nodes],
        )

    # Subtract self-matches when a cell is compared with itself.
    degrees = -left.copies if right is left else np.zeros(len(vertices), int)
    for cell, node_degrees, offset in zip(
        cells, (left_degrees, right_degrees), (0, right_offset)
    ):
        nodes = np.flatnonzero(node_degrees)
        starts = offset + cell.tree.start[nodes]
        sizes = cell.tree.size[nodes]
        members = expand_ranges(starts, sizes)
        np.add.at(degrees, members, np.repeat(node_degrees[nodes], sizes))
        roots = merge_roots(roots, members, np.repeat(starts, sizes))
    edges = pa.record_batch({"src": vertices, "dst": vertices[roots], "links": degrees})
    return edges.filter(degrees > 0)


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.98, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with the same label and ``cosine >= threshold``.

    Adds ``n_links`` (the number of other rows directly linked), ``component_id`` (the smallest id
    in the connected component) and ``kept`` (whether the row has that id). The result is exact in
    double precision and independent of ``cell_size``, the maximum number of vectors per tree.

    A row has no links if its label is null, or its vector is null, empty or zero or contains a null
    or non-finite component. Vectors of different lengths never link. Duplicate rows all appear in
    the output, linked to each other. A row with a null id links normally but is never marked
    ``kept``. Empty input gives empty output.
    """
    if not -1 < threshold <= 1 - TOLERANCE**2:
        raise ValueError(
            f"The threshold must lie between -1 and 1, not at {threshold}."
        )

    def compare_tree_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, other_tree in zip(batch["tree"], batch["other_tree"]):
                cell = _Cell.load(tree)
                yield _compare_cells(
                    cell,
                    _Cell.load(other_tree) if other_tree.is_valid else cell,
                    threshold,
                )

    distinct = _distinct_vectors(vectors)
    cells = distinct.withColumn("run", F.expr(f"vertex DIV {cell_size}")).groupBy(
        "peers", "run"
    )
    schema = (
        "peers string, cell bigint, centre array<double>, radius double, tree binary"
    )
    pairs = _candidate_tree_pairs(
        checkpoint(cells.applyInArrow(_build_cover_tree, schema)), threshold
    )
    edges = checkpoint(
        pairs.mapInArrow(compare_tree_pairs, "src bigint, dst bigint, links bigint")
    )

    groups = duplicate_groups(
        distinct.drop("peers", "embedding"), edges.filter("src != dst")
    )
    degrees = edges.groupBy(F.col("src").alias("vertex")).agg(
        F.sum("links").alias("links")
    )
    groups = with_component_ids(groups).join(degrees, "vertex", "left")
    groups = groups.selectExpr(
        "key", "component_id", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    rows = join_dimension(
        wrap_rows(vectors, key=_content_key()), checkpoint(groups), "key", "left"
    )
    vec_id = F.col(f"{ROW}.vec_id")
    component_id = F.coalesce("component_id", vec_id)
    return unwrap_rows(
        rows,
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=F.coalesce(vec_id == component_id, F.lit(False)),
    )
