"""Tests for retrieval-based packing against the ``tokenizers`` library and a reference BM25."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, pre_tokenizers

from emberloom.llm.arrays import Words
from emberloom.llm.bm25 import TERM_SLOTS, CorpusStatistics, ShardIndex, TermCounts
from emberloom.llm.packing import pack_documents, retrieval_order
from emberloom.llm.queries import packed_pieces, packing_tokenizer
from emberloom.llm.word_tokens import WordTokenizer
from tests.llm.corpus import (
    documents,
    generate_text,
    read_table_rows,
    get_tokenizer_path,
    with_extra_columns,
)
from tests.support import records, rows


@pytest.fixture(scope="module")
def tokenizer():
    return packing_tokenizer()


def encode_with_reference(docs: list[tuple]) -> dict[int, bytes]:
    reference = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encoded = (
        (n, reference.encode(text or "", add_special_tokens=False).ids)
        for n, text in docs
    )
    return {n: struct.pack(f"<{len(ids) + 1}I", *ids, 2) for n, ids in encoded}


def get_contiguous_lengths(pieces: list[dict], id_col: str, offset_col: str) -> Counter:
    """Return each document or sequence length, asserting its pieces are contiguous from 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == lengths[piece[id_col]] and piece["length"] > 0
        lengths[piece[id_col]] += piece["length"]
    return lengths


def get_piece_token_ids(piece: dict, encoded_docs: dict[int, bytes]) -> bytes:
    assert 4 * piece["doc_tokens"] == len(encoded_docs[piece["doc_id"]])
    return encoded_docs[piece["doc_id"]][4 * piece["start"] :][: 4 * piece["length"]]


def build_index(texts: list[str]) -> ShardIndex:
    words = Words.split(pa.array(texts))
    term_counts = TermCounts.of(words)
    doc_freqs = np.bincount(term_counts.terms % TERM_SLOTS, minlength=TERM_SLOTS)
    stats = CorpusStatistics.of(doc_freqs, len(texts), len(words.codes))
    return ShardIndex(
        term_counts.terms,
        stats.impacts(term_counts, words.counts),
        term_counts.counts,
        stats,
    )


def test_index_scores_match_reference_bm25():
    texts = [generate_text(n, 10 + n) for n in range(40)]
    bags = [Counter(text.split()) for text in texts]
    mean_length = sum(bag.total() for bag in bags) / 40

    def score_term(term: str, bag: Counter) -> float:
        doc_freq = sum(term in other for other in bags)
        idf = max(0, math.log((40 - doc_freq + 0.5) / (doc_freq + 0.5)))
        return (
            idf
            * bag[term]
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / mean_length))
        )

    expected = [sum(score_term(term, bag) for term in bags[-1]) for bag in bags[:-1]]
    index = build_index([*texts[:-1], texts[-1].upper().replace(" ", ", ")])
    assert index.scores(39)[:-1] / 255 == pytest.approx(expected, rel=0.02)


def test_seed_document_retrieves_top_unused_neighbours():
    texts = [
        "a b c",
        "x y",
        "a k",
        "x y",
        "a b c",
        "k m",
        "m",
        *(f"w{n}" for n in range(9)),
    ]
    order = retrieval_order(build_index(texts), np.full(16, 2), window=5)
    assert order.tolist() == [0, 4, 2, 5, 1, 3, *range(6, 16)]


def test_every_token_is_packed_exactly_once(spark, tokenizer, small_batches):
    texts = [None, "", " \n", "x ^ y^ ^^", "ΟΔΟΣ İ e\u0301 \u0301 it's 'd"]
    texts += ["a<|endoftext|>b 😀"]
    texts += [
        "".join(f"a{chr(code)}b " for code in range(0x2100)),
        generate_text(0, 30_000, "fr"),
    ]
    docs = [
        *enumerate(texts + [generate_text(n, n) for n in range(80)]),
        (None, "no id"),
    ]
    docs_df = with_extra_columns(
        documents(spark, docs), "ids", "shard", "bucket", "offset"
    )
    pieces = records(pack_documents(docs_df, tokenizer, 100, 8000))
    expected = encode_with_reference(docs)
    assert all(piece["ids"] == get_piece_token_ids(piece, expected) for piece in pieces)
    doc_lengths = get_contiguous_lengths(pieces, "doc_id", "start")
    assert doc_lengths == {doc_id: len(ids) // 4 for doc_id, ids in expected.items()}
    seq_lengths = get_contiguous_lengths(pieces, "sequence_id", "offset")
    short_per_shard = Counter(
        seq_id >> 32 for seq_id, length in seq_lengths.items() if length < 100
    )
    assert max(seq_lengths.values()) == 100 and max(short_per_shard.values()) == 1


def test_related_documents_share_sequences(spark, tokenizer):
    def generate_topic_text(doc_id: int) -> str:
        words = np.random.default_rng(doc_id).integers(40, size=25)
        return " ".join(f"{chr(97 + doc_id % 20)}{word}" for word in words)

    docs_df = documents(
        spark, [(doc_id, generate_topic_text(doc_id)) for doc_id in range(600)]
    )
    topics_by_sequence = defaultdict(set)
    for piece in records(pack_documents(docs_df, tokenizer, 256)):
        topics_by_sequence[piece["sequence_id"]].add(piece["doc_id"] % 20)
    assert np.mean([len(topics) == 1 for topics in topics_by_sequence.values()]) > 0.8


def test_duplicates_are_spread_across_shards_regardless_of_partitioning(
    spark, tokenizer
):
    docs_df = documents(
        spark, [(doc_id, generate_text(0, 20)) for doc_id in range(1200)]
    )
    pieces = rows(pack_documents(docs_df, tokenizer, 512, 20_000))
    assert max(Counter(piece[4] >> 32 for piece in pieces).values()) < 150
    assert (
        rows(pack_documents(docs_df.repartition(5), tokenizer, 512, 20_000)) == pieces
    )


def test_handles_duplicate_rows_and_empty_input(spark, tokenizer):
    docs_df = documents(spark, [(1, None), (1, None)])
    eos = struct.pack("<I", 2)
    assert rows(pack_documents(docs_df, tokenizer)) == [
        (1, 0, 1, 1, 0, pos, eos) for pos in (0, 1)
    ]
    assert pack_documents(docs_df.limit(0), tokenizer).count() == 0


@pytest.mark.parametrize("splits_at_vowels", [False, True])
def test_word_token_ids_match_reference_tokenizer(tmp_path, splits_at_vowels):
    reference = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    path = tmp_path / "own.json"
    if splits_at_vowels:
        vowel_split = pre_tokenizers.Split(Regex("[aeiou]"), "isolated")
        reference.pre_tokenizer = pre_tokenizers.Sequence(
            [vowel_split, pre_tokenizers.Whitespace()]
        )
    reference.save(str(path))
    characters = [chr(code) for code in range(0x21, 0x101)]
    words = [first + second for first in characters for second in characters]
    words += ["Élan,", "straße?!", "it's.", "a.b", "e\u0301.", "word" * 300]
    word_tokenizer = WordTokenizer(str(path), 2)
    actual = word_tokenizer.encoder()(Words.split(pa.array(words))).to_pylist()
    expected = reference.encode_batch_fast(words, add_special_tokens=False)
    assert actual == [
        np.array(enc.ids, word_tokenizer.id_type).tobytes() for enc in expected
    ]
    assert word_tokenizer.encoder()(Words.split(pa.array(["", " "]))).to_pylist() == [
        b"",
        b"",
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        WordTokenizer(get_tokenizer_path("byte_bpe_50k.json"), 0)


def test_supplied_documents_are_packed_with_little_padding(spark, supplied):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(supplied, "documents")
    ]
    pieces = records(packed_pieces(spark, supplied))
    expected = encode_with_reference(docs)
    assert all(
        piece["ids_crc32"] == zlib.crc32(get_piece_token_ids(piece, expected))
        for piece in pieces
    )
    doc_lengths = get_contiguous_lengths(pieces, "doc_id", "start")
    assert doc_lengths == {doc_id: len(ids) // 4 for doc_id, ids in expected.items()}
    seq_lengths = get_contiguous_lengths(pieces, "sequence_id", "offset")
    assert max(
        seq_lengths.values()
    ) == 4096 and seq_lengths.total() > 0.99 * 4096 * len(seq_lengths)
