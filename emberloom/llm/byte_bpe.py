"""Byte-level BPE encoding and decoding with a pretrained rank table.

A regex splits each text into pre-tokens, which are encoded in two tiers. A minimal perfect hash
resolves those that are already in the vocabulary. The rest are merged pairwise, lowest rank first,
using a heap over a linked list of their bytes. Token ids are packed as little-endian unsigned
32-bit integers into one binary value per text, which is also the format that training jobs read.
"""

import base64
import heapq
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.functions.evaluation import once
from emberloom.llm.arrays import (
    Words,
    as_list,
    from_byte_buffers,
    to_byte_buffers,
    concat_runs,
    batch_by_bytes,
    make_word_cache,
)
from emberloom.llm.frames import sanitize_utf8
from emberloom.llm.perfect_hash import NOT_FOUND, PerfectHash
from emberloom.llm.tasks import map_texts

ID_BYTES = 4
# The published pre-tokenization pattern of the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16. The tiktoken library splits them off as symbols.
_NEWER_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)


@dataclass(frozen=True)
class ByteVocabulary:
    """A token-to-rank mapping and its pre-tokenization pattern. A token's rank is also its id."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteVocabulary":
        """Read one base64 token and its rank per line. Executors do not need the file."""
        with open(path, "rb") as vocab_file:
            entries = filter(None, map(bytes.split, vocab_file))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def merge(self, pretoken: bytes) -> bytes:
        """Encode a pre-token as packed ids in ``O(n log n)``; on ties, merge the leftmost pair.

        Segments are identified by their start offset and form a doubly linked list. Stale heap
        entries, whose segments have since been merged with others, are skipped when popped.
        """
        size, get_rank = len(pretoken), self.ranks.get
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_pos[start]
            if middle < end and next_pos[middle] == end:
                next_pos[start], next_pos[middle], prev_pos[end] = end, size + 1, start
                if (
                    start
                    and (rank := get_rank(pretoken[prev_pos[start] : end])) is not None
                ):
                    heapq.heappush(heap, (rank, prev_pos[start], end))
                if (
                    end < size
                    and (rank := get_rank(pretoken[start : next_pos[end]])) is not None
                ):
                    heapq.heappush(heap, (rank, start, next_pos[end]))
        ids = [
            get_rank(pretoken[start:end])
            for start, end in enumerate(next_pos)
            if end <= size
        ]
        return struct.pack(f"<{len(ids)}I", *ids)


def _make_encoder(vocabulary: ByteVocabulary) -> Callable[[pa.Array], pa.Array]:
    token_lookup = PerfectHash.build(vocabulary.ranks)
    # The pattern that excludes the newer characters is slower, and few texts need it.
    unicode16_pattern = regex.sub(
        r"\\p\{[LN]\}", rf"[\g<0>--{_NEWER_CHARACTERS}]", vocabulary.pattern
    )
    splitters = regex.compile(vocabulary.pattern), regex.compile(
        unicode16_pattern, regex.VERSION1
    )
    cached_merge = make_word_cache(lambda pretokens: map(vocabulary.merge, pretokens))

    def encode(texts: pa.Array) -> pa.Array:
        newer_char_flags = pc.match_substring_regex(
            texts, _NEWER_CHARACTERS
        ).to_pylist()
        pretokens = [
            splitters[has_newer_chars].findall(text, concurrent=False)
            for text, has_newer_chars in zip(texts.to_pylist(), newer_char_flags)
        ]
        words = Words.from_lists(pa.array(pretokens, pa.list_(pa.binary())))
        ranks = token_lookup.get(as_list(words.distinct))
        ids = from_byte_buffers(
            ranks.astype("<u4"), ID_BYTES * np.arange(len(ranks) + 1)
        )
        miss_mask = pa.array(ranks == NOT_FOUND)
        ids = pc.replace_with_mask(
            ids, miss_mask, cached_merge(words.distinct.filter(miss_mask))
        )
        return words.replaced(ids)

    return encode


def _make_decoder(vocabulary: ByteVocabulary) -> Callable[[pa.Array], pa.Array]:
    token_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(token_by_rank) + 1
    tokens = pa.array(
        [token_by_rank.get(rank, b"") for rank in range(unknown_id + 1)], pa.binary()
    )
    is_unknown = np.diff(to_byte_buffers(tokens)[1]) == 0

    def decode(packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(packed_ids)
        ids = np.minimum(data.view("<u4"), unknown_id)
        offsets = offsets // ID_BYTES
        is_invalid = np.zeros(len(packed_ids), bool)
        is_invalid[
            np.searchsorted(offsets, np.flatnonzero(is_unknown[ids]), "right") - 1
        ] = True
        decoded = concat_runs(tokens.take(ids), np.diff(offsets))
        return decoded.take(pa.array(np.arange(len(packed_ids)), mask=is_invalid))

    return decode


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", F.expr(f"octet_length(ids) DIV {ID_BYTES}"))


def encode_texts(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Tokenize ``text`` without truncation, adding the packed ``ids`` and their count ``n_tokens``.

    No special tokens are used. Null and empty texts produce empty ids. Duplicate rows are encoded
    independently, and empty input gives empty output. Does not shuffle.
    """
    ids = map_texts(sanitize_utf8("text"), _make_encoder(vocabulary), "binary")
    return _with_token_count(docs.withColumn("ids", once(ids)))


def decode_ids(encoded: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode ``ids`` into the binary column ``decoded``, which may end mid-character.

    Null and empty ids decode to empty bytes. Truncated or out-of-vocabulary ids decode to null.
    """
    ids = F.coalesce("ids", F.lit(b""))
    unknown_id = F.lit(struct.pack("<I", max(vocabulary.ranks.values()) + 1))
    aligned_ids = F.when(F.octet_length(ids) % ID_BYTES != 0, unknown_id).otherwise(ids)
    return encoded.withColumn(
        "decoded", map_texts(aligned_ids, _make_decoder(vocabulary), "binary")
    )


def round_trip(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Encode and then decode each text, returning ``(doc_id, ids, decoded, n_tokens)``.

    Both steps run in one Python worker, a chunk at a time, which uses far less memory than chaining
    :func:`encode_texts` and :func:`decode_ids`. Other columns are dropped.
    """
    encode = _make_encoder(vocabulary)
    decode = _make_decoder(vocabulary)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            offset = 0
            for ids in map(encode, batch_by_bytes(batch["text"])):
                doc_ids = batch["doc_id"].slice(offset, len(ids))
                offset += len(ids)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "ids": ids, "decoded": decode(ids)}
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    schema = "doc_id bigint, ids binary, decoded binary"
    return _with_token_count(texts.mapInArrow(encode_and_decode, schema))
