"""BM25 retrieval (Robertson and Zaragoza, 2009) within one shard of a corpus.

A term is the 32-bit hash of a word, lowercased and stripped of surrounding punctuation. Shards
have their own postings and share corpus-wide statistics.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberloom.llm.arrays import Words, lengths_to_offsets, expand_ranges, word_hashes

# Number of hash buckets for document frequencies, independent of vocabulary size.
TERM_SLOTS = 2**18
_BM25_K1 = 1.2
_BM25_B = 0.75
_LOW_32_MASK = 2**32 - 1


class TermCounts(NamedTuple):
    """Sorted terms, term frequencies and the distinct term count for each document in a batch."""

    terms: np.ndarray
    frequencies: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "TermCounts":
        normalized = pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation))
        hashes = word_hashes(normalized).astype(np.uint32)
        doc_term_keys = words.owners() << 32 | hashes[words.codes]
        doc_term_keys, frequencies = np.unique(doc_term_keys, return_counts=True)
        counts = np.bincount(doc_term_keys >> 32, minlength=len(words.counts))
        return cls(doc_term_keys.astype(np.uint32), frequencies, counts)


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency (IDF) per term bucket and mean document length in words."""

    rarity: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, n_docs: float, n_words: float
    ) -> "CorpusStatistics":
        """Compute corpus statistics. Terms in at least half of all documents get zero IDF."""
        odds = (n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)
        return cls(
            np.log(np.maximum(odds, 1), dtype=np.float32),
            max(n_words, 1) / max(n_docs, 1),
        )

    def impacts(self, docs: TermCounts, doc_lengths: np.ndarray) -> np.ndarray:
        """Return saturated, length-normalized term frequencies, quantized to the range 1 to 255."""
        length_norms = _BM25_K1 * (
            1 - _BM25_B + _BM25_B * doc_lengths / self.mean_length
        )
        saturated_tf = docs.frequencies / (
            docs.frequencies + np.repeat(length_norms, docs.counts)
        )
        return np.ceil(255 * saturated_tf).astype(np.uint8)


class ShardIndex:
    """An inverted index over one shard's documents, which also serve as its queries.

    Queries skip the postings of terms that have zero weight or occur in only one document.
    """

    def __init__(
        self,
        terms: np.ndarray,
        impacts: np.ndarray,
        counts: np.ndarray,
        stats: CorpusStatistics,
    ) -> None:
        self.size = len(counts)
        doc_ids = np.repeat(np.arange(self.size), counts)
        weights = stats.rarity[terms % TERM_SLOTS] * impacts.astype(float)
        sorted_keys = np.sort(
            terms.astype(np.uint64) << 32 | np.arange(len(terms), dtype=np.uint64)
        )
        order = (sorted_keys & _LOW_32_MASK).astype(np.int64)
        doc_freqs = np.unique(terms, return_counts=True)[1]
        self._texts = doc_ids[order]
        self._weights = weights[order]

        starts = np.empty_like(order)
        sizes = np.empty_like(order)
        starts[order] = np.repeat(lengths_to_offsets(doc_freqs)[:-1], doc_freqs)
        sizes[order] = np.repeat(doc_freqs, doc_freqs)
        query_term_indices = np.flatnonzero((sizes > 1) & (weights > 0))
        self._starts = starts[query_term_indices]
        self._sizes = sizes[query_term_indices]
        self._queries = np.searchsorted(query_term_indices, lengths_to_offsets(counts))

    def scores(self, query_doc_id: int) -> np.ndarray:
        """Score every other document against the query document by BM25, up to a scale factor."""
        term_slice = slice(*self._queries[query_doc_id : query_doc_id + 2])
        postings = expand_ranges(self._starts[term_slice], self._sizes[term_slice])
        doc_ids = self._texts.take(postings)
        weights = self._weights.take(postings)
        return np.bincount(doc_ids, weights, self.size).astype(float)
