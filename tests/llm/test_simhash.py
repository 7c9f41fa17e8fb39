"""Tests for SimHash fingerprints, BK-trees and clustering against all-pairs comparison."""

import re

import numpy as np
import pytest
import xxhash

from emberloom.llm.bk_tree import BKTree, hamming_distance
from emberloom.llm.classes import with_component_ids
from emberloom.llm.queries import simhash_classes
from emberloom.llm.simhash import (
    drop_simhash_duplicates,
    cluster_fingerprints,
    find_simhash_duplicates,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    find_component_ids,
    read_table_rows,
    create_df,
    with_extra_columns,
)
from tests.support import rows

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "Two WORDS"),
    (4, "Two WORDS"),
    (4, "another text with that id"),
    (5, "two\nwords "),
    (None, "two words"),
    (None, "no id at all"),
    (6, "É\u00a0x\x1cy"),
    (7, "a b c d"),
    (8, generate_text(0, 100_000)),
    (9, generate_text(0, 100_000) + " and a little more"),
]


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = (2 * column.count("1") > len(hashes) for column in zip(*hashes))
    return sum(bit << 63 - pos for pos, bit in enumerate(bits))


def reference_components(ids: list, fingerprints: np.ndarray, radius: int) -> list:
    adjacency = hamming_distance(fingerprints[:, None], fingerprints) <= radius
    return find_component_ids(ids, [np.flatnonzero(row) for row in adjacency])


def reference_duplicates(docs: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    components = reference_components(ids, np.array(fingerprints, np.uint64), 2)
    return sorted(
        zip(ids, (f"{value:016x}" for value in fingerprints), components), key=repr
    )


def generate_similar_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping bits of earlier ones, a third from the first."""
    rng = np.random.default_rng(count)
    values = rng.integers(2**64, size=20, dtype=np.uint64).tolist()
    while len(set(values)) < count:
        value = values[rng.integers(len(values)) if len(values) % 3 else 0]
        for bit in rng.integers(64, size=rng.integers(1, 6)).tolist():
            value ^= 1 << bit
        values.append(value)
    return rng.permutation(np.array(sorted(set(values)), np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 2, 7, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = generate_similar_fingerprints(600)
    tree = BKTree.build(np.r_[values[:400], ~values[0]])
    queries = values[300:]
    parents, distances = np.divmod(tree.edges, 65)
    assert np.array_equal(
        hamming_distance(tree.values[1:], tree.values[parents]), distances
    )
    expected = np.nonzero(hamming_distance(queries[:, None], tree.values) <= radius)
    assert sorted(zip(*tree.within(queries, radius))) == list(zip(*expected))


@pytest.mark.parametrize("radius", [2, 4])
def test_oversized_shards_preserve_connected_components(spark, request, radius):
    if radius == 4:
        request.getfixturevalue("no_broadcast")
    values = generate_similar_fingerprints(900)
    df = create_df(
        spark, "doc_id bigint, vertex bigint", list(enumerate(values.tolist()))
    )
    clusters_df = with_component_ids(cluster_fingerprints(df, radius, tree_size=40))
    actual = dict(rows(clusters_df.select("first_id", "component_id")))
    expected = reference_components(list(range(900)), values, radius)
    assert [actual.get(doc_id, doc_id) for doc_id in range(900)] == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "vertex", "fingerprint", "component_id"
    )
    assert sorted(
        rows(find_simhash_duplicates(docs_df)), key=repr
    ) == reference_duplicates(EDGE_CASE_ROWS)
    assert find_simhash_duplicates(docs_df.limit(0)).count() == 0


def test_keeps_exactly_one_row_per_cluster(spark, either_way):
    docs_df = with_extra_columns(documents(spark, EDGE_CASE_ROWS), "key", "won", "row")
    expected = [
        (*EDGE_CASE_ROWS[i], "key", "won", "row") for i in (8, 0, 3, 5, 9, 10, 11)
    ]
    assert rows(drop_simhash_duplicates(docs_df)) == expected


def test_supplied_document_clusters_match_reference(spark, supplied):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(supplied, "documents")
    ]
    assert sorted(
        rows(simhash_classes(spark, supplied)), key=repr
    ) == reference_duplicates(docs)
