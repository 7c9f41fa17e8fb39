"""Pack documents with similar vocabulary into training sequences.

Based on Zhao et al., *Analysing the impact of sequence composition on language model pre-training*
(2024). The first pass computes corpus-wide document frequencies. The second tokenizes the texts and
shuffles them once into evenly sized shards, grouped by MinHash bucket. Each shard builds a BM25
index and fills each context window with a seed document's highest-scoring unused neighbours.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.llm.arrays import (
    Words,
    from_byte_buffers,
    to_byte_buffers,
    lengths_to_offsets,
    batch_by_bytes,
)
from emberloom.llm.bm25 import TERM_SLOTS, CorpusStatistics, ShardIndex, TermCounts
from emberloom.llm.frames import sanitize_utf8
from emberloom.llm.tasks import sum_over_tasks, with_shards
from emberloom.llm.word_tokens import WordTokenizer

TARGET_SHARD_BYTES = 4 * 2**20
_NUM_BUCKETS = 2**16
# Keep batches small because encoding shares memory with the tokenizer and the word cache.
_ENCODE_BATCH_BYTES = 2**20
# Fixed per-document overhead, which bounds the number of empty documents in a shard.
_DOCUMENT_BYTES = 128
_ENCODED_SCHEMA = "doc_id bigint, bucket int, ids binary, terms binary, impacts binary"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


def _minhash_buckets(term_counts: TermCounts) -> np.ndarray:
    """Return each text's MinHash bucket. Collision probability approximates Jaccard similarity."""
    min_hashes = np.append(term_counts.terms, 0)[
        lengths_to_offsets(term_counts.counts)[:-1]
    ]
    return np.where(term_counts.counts > 0, min_hashes % _NUM_BUCKETS, 0).astype(
        np.int32
    )


def _compute_corpus_statistics(texts: DataFrame) -> tuple[CorpusStatistics, np.ndarray]:
    """Return the corpus statistics and the size of each bucket in bytes."""
    splits = [TERM_SLOTS, TERM_SLOTS + _NUM_BUCKETS]

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(splits[-1] + 2)
        doc_freqs, sizes, totals = np.split(sums, splits)
        for chunk in (
            chunk for batch in batches for chunk in batch_by_bytes(batch["text"])
        ):
            words = Words.split(chunk)
            term_counts = TermCounts.of(words)
            doc_bytes = pc.binary_length(chunk).to_numpy() + _DOCUMENT_BYTES
            doc_freqs += np.bincount(
                term_counts.terms % TERM_SLOTS, minlength=TERM_SLOTS
            )
            sizes += np.bincount(_minhash_buckets(term_counts), doc_bytes, _NUM_BUCKETS)
            totals += len(chunk), len(words.codes)
        return sums

    doc_freqs, sizes, totals = np.split(
        sum_over_tasks(texts, aggregate_partition, splits[-1] + 2), splits
    )
    return CorpusStatistics.of(doc_freqs, *totals), sizes.astype(np.int64)


def _encode(
    tokenizer: WordTokenizer,
    corpus_stats: CorpusStatistics,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    load_encoder = functools.cache(tokenizer.encoder)
    for batch in filter(len, batches):
        row_offset = 0
        for chunk in batch_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
            words = Words.split(chunk)
            term_counts = TermCounts.of(words)
            offsets = lengths_to_offsets(term_counts.counts)
            columns = {
                "doc_id": batch["doc_id"].slice(row_offset, len(chunk)),
                "bucket": _minhash_buckets(term_counts),
                "ids": load_encoder()(words),
                "terms": from_byte_buffers(
                    term_counts.terms, offsets * term_counts.terms.itemsize
                ),
                "impacts": from_byte_buffers(
                    corpus_stats.impacts(term_counts, words.counts), offsets
                ),
            }
            row_offset += len(chunk)
            yield pa.record_batch(columns)


def retrieval_order(index: ShardIndex, lengths: np.ndarray, window: int) -> np.ndarray:
    """Return document indices in the order they are packed into consecutive windows.

    Each window is seeded with the document that overflowed the previous one, or otherwise the first
    unused document. Its unused neighbours follow by descending score, with ties broken by index.
    """
    unused = np.ones(len(lengths), bool)
    order, num_tokens = [], 0
    while len(order) < len(lengths):
        scores = (
            np.where(unused, index.scores(order[-1]), -1.0)
            if num_tokens
            else unused * 1.0
        )
        target_tokens = window if num_tokens else 1
        while num_tokens < target_tokens and len(order) < len(lengths):
            best_idx = scores.argmax()
            scores[best_idx], unused[best_idx] = -1.0, False
            order.append(best_idx)
            num_tokens += lengths[best_idx]
        num_tokens %= window
    return np.array(order)


def _pack_shard(
    tokenizer: WordTokenizer,
    corpus_stats: CorpusStatistics,
    window: int,
    shard: pa.Table,
) -> pa.Table:
    shard = shard.sort_by(
        [("doc_id", "ascending"), ("ids", "ascending"), ("terms", "ascending")]
    )
    encoded_docs = shard["ids"].combine_chunks()
    terms = to_byte_buffers(shard["terms"].combine_chunks())[0].view(np.uint32)
    impacts, term_offsets = to_byte_buffers(shard["impacts"].combine_chunks())
    index = ShardIndex(terms, impacts, np.diff(term_offsets), corpus_stats)
    lengths = (
        np.diff(to_byte_buffers(encoded_docs)[1]).astype(np.int64)
        // tokenizer.id_type.itemsize
        + 1
    )
    order = retrieval_order(index, lengths, window)

    data, offsets = to_byte_buffers(encoded_docs.take(order))
    doc_ends = offsets[1:] // tokenizer.id_type.itemsize
    token_ids = np.insert(
        data.view(tokenizer.id_type), doc_ends, tokenizer.end_id
    ).astype("<u4")
    doc_starts = lengths_to_offsets(lengths[order])
    boundaries = np.union1d(doc_starts, np.arange(0, len(token_ids), window))
    doc_positions = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
    segments = {
        "doc_id": shard["doc_id"].take(order[doc_positions]),
        "start": boundaries[:-1] - doc_starts[doc_positions],
        "length": np.diff(boundaries),
        "doc_tokens": lengths[order[doc_positions]],
        "sequence_id": (shard["shard"][0].as_py() << 32) + boundaries[:-1] // window,
        "offset": boundaries[:-1] % window,
        "ids": from_byte_buffers(token_ids, boundaries * token_ids.itemsize),
    }
    return pa.table(segments)


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    window: int = 4096,
    shard_bytes: int = TARGET_SHARD_BYTES,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows into sequences of at most ``window`` tokens.

    Each document is tokenized in full and terminated with the tokenizer's end token, for a total of
    ``doc_tokens`` tokens. Each output row is a segment of ``length`` tokens from position ``start``
    in the document, placed at ``offset`` in sequence ``sequence_id``. Its ``ids`` are little-endian
    uint32 values. Every token belongs to exactly one segment. Shards hold about ``shard_bytes`` of
    text, and only the last sequence in a shard can be shorter than ``window``.

    Null or empty text produces only the end token, and long text spans multiple sequences.
    Duplicate rows and rows with a null ID are all packed. Ties between neighbours go to the smaller
    ID. Other columns are ignored, and empty input produces no rows.
    """
    if window < 1:
        raise ValueError(f"A window must hold at least one token, not {window}.")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    corpus_stats, bucket_sizes = _compute_corpus_statistics(texts.select("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode(tokenizer, corpus_stats, batches)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(tokenizer, corpus_stats, window, shard)

    encoded_df = texts.mapInArrow(encode, _ENCODED_SCHEMA)
    sharded_df = with_shards(
        encoded_df, bucket_sizes, shard_bytes, F.xxhash64("doc_id", "ids")
    )
    # Assign shards to partitions round-robin; hash partitioning so few keys would cause skew.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = sharded_df.withColumn(
        "shard", F.col("shard").cast("int")
    ).repartitionById(num_partitions, "shard")
    return partitioned_df.groupBy("shard").applyInArrow(pack, _PIECES_SCHEMA)
