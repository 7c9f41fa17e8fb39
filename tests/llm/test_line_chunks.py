"""Tests for line chunk deduplication against a pure Python reference implementation."""

import itertools
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from emberloom.llm import line_chunks as module
from emberloom.llm.line_chunks import line_chunks, remove_repeated_chunks
from emberloom.llm.queries import texts_without_repeats
from tests.llm.corpus import (
    documents,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import get_physical_plan, rows


def lines(seed: object, count: int) -> str:
    return "\n".join(generate_text((seed, i), 6) for i in range(count))


def reference_chunks(text: str, window: int = 2, reach: int = 1) -> list[str]:
    doc_lines = text.split("\n")
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in doc_lines]
    rolling_hashes = [0] * len(doc_lines)
    for i in range(len(doc_lines)):
        for lag in range(min(window, i + 1)):
            rolling_hashes[i] ^= (
                hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag
            ) % 2**64
    sort_keys = [value ^ 2**63 for value in rolling_hashes]

    def is_local_minimum(i: int) -> bool:
        neighbours = sort_keys[max(0, i - reach) : i] + sort_keys[i + 1 : i + reach + 1]
        return sort_keys[i] < min(neighbours)

    ends = [i + 1 for i in range(1, len(doc_lines) - 2) if is_local_minimum(i)]
    return [
        "\n".join(doc_lines[a:b])
        for a, b in itertools.pairwise([0, *ends, len(doc_lines)])
    ]


def reference_deduplicate(docs: list[tuple]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        doc_lines = text.split("\n")
        ends = itertools.accumulate(
            chunk.count("\n") + 1 for chunk in reference_chunks(text)
        )
        chunk_spans = set(itertools.pairwise([0, *ends]))
        non_blank = [i for i, line in enumerate(doc_lines) if line.strip()]
        pair_spans, removed_spans = {
            (a, b + 1) for a, b in itertools.pairwise(non_blank)
        }, set()
        for start, end in sorted(chunk_spans | pair_spans):
            passage = "\n".join(doc_lines[start:end])
            if passage in seen and "\n" in passage.strip():
                removed_spans.add((start, end))
            seen.add(passage)
        removed_indices = {i for span in removed_spans for i in range(*span)}
        kept_lines = [
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        ]
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(removed_spans & chunk_spans),
                len(removed_indices),
            )
        )
    return results


PASSAGE = lines("passage", 30)
SHIFTED_PASSAGE_DOCS = [
    (n, f"{lines(n, n + 1)}\n{PASSAGE}\n{lines(-n - 1, 3)}") for n in range(12)
]


@pytest.mark.parametrize(("window", "reach"), [(2, 1), (1, 1), (3, 4)])
def test_chunks_end_at_local_minima(spark, window, reach):
    texts = [
        "",
        "\n",
        "a",
        "a\n" * 9,
        "a\r\nb\r\n\r\nc",
        *(lines(n, n) for n in range(40)),
    ]
    chunks = line_chunks(F.col("text"), window, reach)
    actual = rows(documents(spark, list(enumerate(texts))).select("doc_id", chunks))
    assert actual == [
        (n, reference_chunks(text, window, reach)) for n, text in enumerate(texts)
    ]


def test_removes_duplicate_passage_at_any_offset(spark, either_way):
    actual = rows(remove_repeated_chunks(documents(spark, SHIFTED_PASSAGE_DOCS)))
    assert actual == reference_deduplicate(SHIFTED_PASSAGE_DOCS)
    assert actual[0][1] == SHIFTED_PASSAGE_DOCS[0][1]
    for n, text, _, removed_lines in actual[1:]:
        assert removed_lines == 30
        assert text.startswith(lines(n, n + 1)) and text.endswith(lines(-n - 1, 3))


def test_fully_removes_short_duplicates_regardless_of_chunk_boundaries(spark):
    docs, expected = [], []
    for length, separator in itertools.product(range(2, 7), ["\n", "\n\n"]):
        passage = lines((length, separator), length).replace("\n", separator)
        for copy_index in range(21):
            n = len(docs)
            prefix = lines(("before", n), copy_index + 1)
            suffix = lines(("after", n), 3)
            docs.append((n, f"{prefix}\n{passage}\n{suffix}"))
            deduped_row = (n, f"{prefix}\n{suffix}", passage.count("\n") + 1)
            expected.append(deduped_row if copy_index else (*docs[-1], 0))
    assert (
        rows(remove_repeated_chunks(documents(spark, docs)).drop("removed_chunks"))
        == expected
    )


def test_resolves_fingerprint_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(module, "_fingerprint", lambda chunk: F.xxhash64(chunk) % 1)
    assert rows(
        remove_repeated_chunks(documents(spark, SHIFTED_PASSAGE_DOCS))
    ) == reference_deduplicate(SHIFTED_PASSAGE_DOCS)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    data = [
        (1, None),
        (2, ""),
        (3, "one\n\n"),
        (4, "one\n\n"),
        (5, "a\nb"),
        (5, "a\nb"),
    ]
    data += [(None, "a\nb"), (6, "a\nb"), (6, "c\nd"), (None, None)]
    docs_df = with_extra_columns(
        documents(spark, data), "key", "removed", "chunks", "removed_lines", "row"
    )
    deduped_df = remove_repeated_chunks(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed_chunks"]
    assert rows(
        deduped_df.where("key = 'key'").select("doc_id", "text", "removed_lines")
    ) == [
        (None, None, 0),
        (None, "", 2),
        (1, None, 0),
        (2, "", 0),
        (3, "one\n\n", 0),
        (4, "one\n\n", 0),
        (5, "a\nb", 0),
        (5, "a\nb", 0),
        (6, "", 2),
        (6, "c\nd", 0),
    ]
    assert remove_repeated_chunks(docs_df.limit(0)).count() == 0


def test_removes_duplicates_within_long_document(spark):
    docs = [(1, "\n".join([lines("long", 30_000)] * 2))]
    actual = rows(remove_repeated_chunks(documents(spark, docs)).where("text != ''"))
    assert actual == reference_deduplicate(docs) and actual[0][3] > 29_990


def test_deduplicates_supplied_documents_without_python_udfs(spark, supplied):
    deduped_df = texts_without_repeats(spark, supplied)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduped_df))
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(supplied, "documents")
    ]
    assert rows(deduped_df) == reference_deduplicate(docs)
