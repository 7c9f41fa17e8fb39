"""Near-duplicate text detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance ``r`` match
in at least one of ``r + 1`` bit blocks, so assigning each to one shard per block misses no matches.
A shard normally has one tree, which is searched locally. Oversized shards are split into several
trees, which are broadcast to the shard's other parts, or shuffled if too large to broadcast. Each
search emits at most one edge per fingerprint rather than all matching pairs.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.llm.arrays import steps
from emberloom.llm.bk_tree import BITS, BKTree
from emberloom.llm.classes import duplicate_groups, with_component_ids
from emberloom.llm.frames import document_key, first_document, unwrap_rows, wrap_rows
from emberloom.llm.tasks import map_texts
from emberloom.operators.components import merge_roots
from emberloom.operators.joins import fits_broadcast, join_dimension
from emberloom.session import checkpoint, checkpoint_with_metrics

SHINGLE_SIZE = 3
MAX_DISTANCE = 2
TREE_SIZE = 4096
_SEED = 42
_HASH_BATCH_SIZE = 2**15
_PROBE_BATCH_SIZE = 512


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for batch in steps(len(hashes), _HASH_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[batch].view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42). Text is
    ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words
    joined by spaces, and is weighted by its frequency. Shorter text forms a single shingle, and
    null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(
        F.coalesce(text, F.lit("")).cast("binary"), compute_fingerprints, "bigint"
    )


def _shard_fingerprints(
    fingerprints: DataFrame, num_rows: int, radius: int, tree_size: int
) -> DataFrame:
    """Return ``(shard, parts, part, vertex)`` rows, with up to about ``tree_size`` per part."""
    num_shards = max(1, math.ceil(2 * (radius + 1) * num_rows / tree_size))

    def get_shard_id(low: int, high: int) -> Column:
        block = F.shiftrightunsigned(
            F.shiftleft("vertex", BITS - high), BITS - high + low
        )
        return F.pmod(F.xxhash64(F.lit(low), block), F.lit(num_shards))

    bit_ranges = itertools.pairwise(BITS * i // (radius + 1) for i in range(radius + 2))
    shard_ids = F.array_distinct(F.array(*itertools.starmap(get_shard_id, bit_ranges)))
    entries = fingerprints.select("vertex", F.explode(shard_ids).alias("shard"))
    part_counts = entries.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("parts")
    )
    oversized_shards, metrics = checkpoint_with_metrics(
        part_counts.filter("parts > 1"), rows=F.count("*")
    )
    entries = join_dimension(
        entries, oversized_shards, "shard", "left", metrics["rows"]
    ).fillna({"parts": 1})
    return entries.withColumn("part", F.pmod(F.xxhash64("vertex"), "parts"))


def _build_bk_tree(entries: pa.Table) -> pa.Table:
    tree = BKTree.build(np.sort(entries["vertex"].to_numpy()))
    shard_columns = {name: entries[name][:1] for name in ("shard", "parts", "part")}
    return pa.table({**shard_columns, "nodes": [tree.values], "edges": [tree.edges]})


def _pair_trees_with_probes(trees: DataFrame) -> DataFrame:
    """Pair each tree with its own and later parts of its shard, as ``(nodes, edges, probes)``."""
    self_pairs = trees.select("nodes", "edges", F.col("nodes").alias("probes"))
    build_df = trees.filter("part < parts - 1").drop("parts")
    if not build_df.count():
        return self_pairs
    earlier_part = F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("part")
    probe_df = trees.filter("part > 0").select(
        "shard", earlier_part, F.col("nodes").alias("probes")
    )
    cross_pairs = probe_df.join(
        F.broadcast(build_df) if fits_broadcast(build_df) else build_df,
        ["shard", "part"],
    )
    return self_pairs.union(cross_pairs.select(*self_pairs.columns))


def _spanning_links(tree: BKTree, probes: np.ndarray, radius: int) -> pa.RecordBatch:
    """Return edges with the same connected components as all probe-node pairs within ``radius``."""
    vertices, inverse = np.unique(np.r_[tree.values, probes], return_inverse=True)
    node_vertices, probe_vertices = np.split(inverse, [len(tree.values)])
    roots = np.arange(len(vertices))
    for batch in steps(len(probes), _PROBE_BATCH_SIZE):
        probe_idx, node_idx = tree.within(probes[batch], radius)
        roots = merge_roots(
            roots, probe_vertices[batch][probe_idx], node_vertices[node_idx]
        )
    is_non_root = vertices != vertices[roots]
    return pa.record_batch(
        {"src": vertices[is_non_root], "dst": vertices[roots][is_non_root]}
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return :func:`duplicate_groups` for ``(doc_id, vertex)`` rows with fingerprints as vertices."""
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1} bits, not {max_distance}."
        )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                nodes, edges, probes = (field.values.to_numpy() for field in row)
                yield _spanning_links(BKTree(nodes, edges), probes, max_distance)

    agg_exprs = F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    groups, metrics = checkpoint_with_metrics(
        fingerprints.groupBy("vertex").agg(*agg_exprs), n=F.count("*")
    )
    shard_parts = _shard_fingerprints(
        groups, metrics["n"], max_distance, tree_size
    ).groupBy("shard", "part")
    schema = "shard bigint, parts bigint, part bigint, nodes array<bigint>, edges array<bigint>"
    tree_probe_pairs = _pair_trees_with_probes(
        checkpoint(shard_parts.applyInArrow(_build_bk_tree, schema))
    )
    edges_df = checkpoint(
        tree_probe_pairs.mapInArrow(search_trees, "src bigint, dst bigint")
    )
    return duplicate_groups(groups, edges_df)


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    ``fingerprint`` is the :func:`simhash` of the full text as 16 hex digits. Fingerprints within
    Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest ID in the
    connected component. Null and blank texts are matched like any others. Duplicate rows are
    preserved. A row with a null ID has a null component unless it is connected to a non-null ID.
    Other columns are ignored, and empty input produces no rows.
    """
    fingerprints = checkpoint(
        docs.select("doc_id", simhash("text", shingle_words).alias("vertex"))
    )
    clusters = with_component_ids(cluster_fingerprints(fingerprints, max_distance))
    fingerprints = join_dimension(
        fingerprints,
        checkpoint(clusters.select("vertex", "component_id")),
        "vertex",
        "left",
    )
    return fingerprints.select(
        "doc_id",
        F.format_string("%016x", "vertex").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per :func:`find_simhash_duplicates` cluster, preserving all columns.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by a hash of the
    text. The choice among rows with the same ID and text is arbitrary.
    """
    simhash_col = simhash("text", shingle_words).alias("vertex")
    fingerprints = checkpoint(
        docs.select("doc_id", document_key().alias("key"), simhash_col)
    )
    clusters = cluster_fingerprints(fingerprints, max_distance).select(
        "vertex", "class"
    )
    duplicates = join_dimension(fingerprints, clusters, "vertex")
    representatives = duplicates.groupBy("class").agg(
        first_document("key")["key"].alias("key")
    )
    keep_flags = representatives.select("key", F.lit(True).alias("won"))
    keep_flags = keep_flags.union(duplicates.select("key", F.lit(False)))
    keep_flags = checkpoint(
        keep_flags.groupBy("key").agg(F.bool_or("won").alias("won"))
    )

    keyed_df = wrap_rows(docs, key=document_key())
    unique_df = join_dimension(keyed_df, keep_flags, "key", "left_anti")
    deduplicated_df = join_dimension(
        keyed_df, keep_flags.filter("won"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return unwrap_rows(unique_df.unionByName(deduplicated_df))
