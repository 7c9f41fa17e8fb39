"""Corpus-wide deduplication of multi-line passages, using only DataFrame functions.

Texts are split at local minima of a rolling hash over their line hashes (Bjørner et al.,
*Content-dependent chunking for differential compression*, 2010). A boundary depends only on nearby
lines, so the interior of a long passage yields the same chunks wherever it appears. Passage edges
and short passages may not, so all overlapping pairs of non-blank lines are compared as well.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.llm.bloom import BloomFilter
from emberloom.llm.frames import (
    ROW,
    bind,
    document_key,
    first_document,
    unwrap_rows,
    wrap_rows,
)
from emberloom.operators.joins import join_dimension
from emberloom.session import checkpoint, checkpoint_with_metrics

_TWO_NONBLANK_LINES = r"\A\s*+[^\n]*+\n\s*+\S"
_FALSE_POSITIVE_RATE = 0.01
_LOW_32_MASK = 2**32 - 1


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the last ``window`` line hashes at each line."""

    def hash_window(acc: Column, i: Column) -> Column:
        for lag in range(1, window):
            lagged = F.coalesce(F.get(hashes, i - lag), F.lit(0))
            rotated = F.shiftleft(lagged, lag).bitwiseOR(
                F.shiftrightunsigned(lagged, 64 - lag)
            )
            acc = acc.bitwiseXOR(rotated)
        return acc

    return F.transform(hashes, hash_window)


def _chunk_ends(rolling: Column, reach: int) -> Column:
    """Return the exclusive end line of every chunk. Splitting never creates a one-line chunk."""
    num_lines = F.size(rolling)

    def mark_local_minimum(value: Column, i: Column) -> Column:
        neighbours = (
            F.get(rolling, i + offset) for offset in range(-reach, reach + 1) if offset
        )
        is_lower = (
            F.coalesce(value < neighbour, F.lit(True)) for neighbour in neighbours
        )
        return F.when(
            functools.reduce(operator.and_, is_lower, i.between(1, num_lines - 3)),
            i + 1,
        )

    return F.concat(
        F.array_compact(F.transform(rolling, mark_local_minimum)), F.array(num_lines)
    )


def _encode_span(start: Column, end: Column) -> Column:
    """Pack the line range ``[start, end)`` into one bigint that sorts by ``start``."""
    # Store the length: Spark's array set functions hash a bigint by XORing its halves, so start
    # and end would cancel out.
    return F.shiftleft(start.cast("bigint"), 32) + (end - start)


def _decode_span(span: Column) -> tuple[Column, Column]:
    start = F.shiftright(span, 32).cast("int")
    return start, start + span.bitwiseAND(_LOW_32_MASK).cast("int")


def _extract_passages(lines: Column, spans: Column) -> Column:
    """Return a struct for each span with the encoded span (``place``) and its text (``chunk``)."""

    def extract_passage(span: Column) -> Column:
        start, end = _decode_span(span)
        text = F.array_join(F.slice(lines, start + 1, end - start), "\n")
        return F.struct(span.alias("place"), text.alias("chunk"))

    return F.transform(spans, extract_passage)


def _chunk_spans(lines: Column, window: int, reach: int) -> Column:
    if not 1 <= window <= 64 or reach < 1:
        raise ValueError(
            "The window must be from 1 to 64 lines, and the reach at least 1."
        )

    def build_spans(ends: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return _encode_span(F.coalesce(F.get(ends, i - 1), F.lit(0)), end)

        return F.transform(ends, build_span)

    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    rolling = bind(hashes, functools.partial(_rolling_hashes, window=window))
    return bind(bind(rolling, functools.partial(_chunk_ends, reach=reach)), build_spans)


def _pair_spans(lines: Column) -> Column:
    """Return the span from each non-blank line through the next non-blank line."""

    def build_spans(indices: Column) -> Column:
        return F.transform(
            indices, lambda start, i: _encode_span(start, F.get(indices, i + 1) + 1)
        )

    nonblank_indices = F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i))
    return F.array_compact(bind(F.array_compact(nonblank_indices), build_spans))


def line_chunks(text: Column, window: int = 2, reach: int = 1) -> Column:
    """Split a text into chunks that reproduce it when joined with newlines; null stays null.

    A chunk ends at a line whose rolling hash is lower than all others within ``reach`` lines,
    giving an average chunk length of ``2 * reach + 1`` lines.
    """

    def extract_chunks(lines: Column) -> Column:
        return _extract_passages(lines, _chunk_spans(lines, window, reach))

    return bind(F.split(text, "\n"), extract_chunks)["chunk"]


def _fingerprint(chunk: str) -> Column:
    return F.xxhash64(chunk)


def _find_duplicate_candidates(docs_df: DataFrame, passages: Column) -> DataFrame:
    """Return ``(key, doc_id, place, chunk)`` for each occurrence of a possibly duplicate passage.

    Only fingerprints are shuffled. Duplicate fingerprints go into a Bloom filter of bounded size,
    whose false positives only add more chunks to the exact comparison.
    """
    passages_df = docs_df.select(document_key().alias("key"), "doc_id", "text")
    passages_df = passages_df.select("key", "doc_id", F.inline(passages))
    counts_df = passages_df.groupBy(_fingerprint("chunk").alias("key")).count()
    repeated_df, metrics = checkpoint_with_metrics(
        counts_df.filter("count > 1"), rows=F.count("*")
    )
    bloom_filter = BloomFilter.build(repeated_df, metrics["rows"], _FALSE_POSITIVE_RATE)
    is_multiline = F.col("chunk").rlike(_TWO_NONBLANK_LINES)
    return passages_df.filter(
        bloom_filter.might_contain(_fingerprint("chunk")) & is_multiline
    )


def _find_spans_to_remove(candidates_df: DataFrame) -> DataFrame:
    """Return ``(key, removed)`` rows listing the spans to remove from each document.

    Grouping by the chunk text makes the comparison byte-exact. Both steps use map-side partial
    aggregation, so even a chunk that appears in a third of all documents causes no skew.
    """
    by_chunk = candidates_df.groupBy(_fingerprint("chunk"), "chunk")
    first_df = by_chunk.agg(first_document("key", "place").alias("first"))
    retained_df = first_df.select(
        "first.key", "first.place", F.lit(True).alias("spared")
    )
    spans_df = retained_df.union(candidates_df.select("key", "place", F.lit(False)))
    removed = F.array_except(
        F.collect_set("place"), F.collect_set(F.when(F.col("spared"), F.col("place")))
    )
    return (
        spans_df.groupBy("key")
        .agg(removed.alias("removed"))
        .filter(F.size("removed") > 0)
    )


def _remove_spans(removed: Column, window: int, reach: int, lines: Column) -> Column:
    """Return the remaining ``text`` with the counts of removed ``chunks`` and ``lines``."""

    def expand_span(span: Column) -> Column:
        start, end = _decode_span(span)
        return F.sequence(start, end - 1)

    removed_indices = F.array_distinct(F.flatten(F.transform(removed, expand_span)))
    retained_indices = F.array_except(
        F.transform(lines, lambda _, i: i), removed_indices
    )
    removed_chunks = F.array_intersect(removed, _chunk_spans(lines, window, reach))
    return F.struct(
        F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n").alias(
            "text"
        ),
        F.array_size(removed_chunks).alias("chunks"),
        F.array_size(removed_indices).alias("lines"),
    )


def remove_repeated_chunks(
    docs_df: DataFrame, window: int = 2, reach: int = 1
) -> DataFrame:
    """Deduplicate multi-line passages in ``text`` across the corpus, keeping the first occurrence.

    Adds ``removed_chunks``, the number of whole :func:`line_chunks` removed as duplicates, and
    ``removed_lines``, the total number of lines removed. Only byte-identical passages with at least
    two non-blank lines are removed. The first occurrence is the earliest one in the document with
    the smallest ``doc_id``; null ids sort last.

    No rows are dropped, though a duplicate text may become empty. Null and empty texts are
    unchanged, and long texts are not truncated. Rows with the same id and text count as one
    document and get the same result. Empty input gives empty output.
    """

    def extract_chunks_and_pairs(lines: Column) -> Column:
        spans = F.array_union(_chunk_spans(lines, window, reach), _pair_spans(lines))
        return _extract_passages(lines, spans)

    removals_df = checkpoint(
        _find_spans_to_remove(
            _find_duplicate_candidates(
                docs_df, bind(F.split("text", "\n"), extract_chunks_and_pairs)
            )
        )
    )
    joined_df = join_dimension(
        wrap_rows(docs_df, key=document_key()), removals_df, "key", "left"
    )
    text = F.col(f"{ROW}.text")
    removed = F.col("removed")
    deduped = bind(
        F.split(text, "\n"), functools.partial(_remove_spans, removed, window, reach)
    )
    return unwrap_rows(
        joined_df.withColumn("rest", F.when(removed.isNotNull(), deduped)),
        text=F.coalesce("rest.text", text),
        removed_chunks=F.coalesce("rest.chunks", F.lit(0)),
        removed_lines=F.coalesce("rest.lines", F.lit(0)),
    )
