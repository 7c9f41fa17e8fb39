"""Tests for byte-level BPE, using round trips and ``tiktoken`` as a reference."""

import struct
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from emberloom.llm import arrays
from emberloom.llm.byte_bpe import ByteVocabulary, decode_ids, encode_texts, round_trip
from emberloom.llm.perfect_hash import NOT_FOUND, PerfectHash
from emberloom.llm.queries import token_digests
from tests.llm.corpus import (
    documents,
    generate_text,
    read_table_rows,
    create_df,
    get_tokenizer_path,
    with_extra_columns,
)
from tests.support import get_physical_plan, rows


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def encode_with_reference(vocabulary: ByteVocabulary, texts: list[str]) -> list[bytes]:
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [
        struct.pack(f"<{len(ids)}I", *ids)
        for ids in map(encoding.encode_ordinary, texts)
    ]


@given(
    st.sets(st.binary(max_size=3), min_size=1, max_size=60),
    st.lists(st.binary(max_size=3)),
)
def test_hash_is_minimal_and_perfect(keys, other_keys):
    items = {key: index for index, key in enumerate(keys)}
    perfect_hash = PerfectHash.build(items)
    assert len(perfect_hash.keys) == len(items)
    for lookup_keys in list(keys), other_keys:
        assert perfect_hash.get(lookup_keys).tolist() == [
            items.get(key, NOT_FOUND) for key in lookup_keys
        ]


def test_merge_prefers_lowest_rank_then_leftmost_pair():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    vocab = ByteVocabulary(single_bytes | {b"bc": 300, b"ab": 301, b"aa": 302})
    assert vocab.merge(b"abc") == struct.pack("<2I", 97, 300)
    assert vocab.merge(b"aaa") == struct.pack("<2I", 302, 97)
    with pytest.raises(ValueError, match="every single byte"):
        ByteVocabulary({b"a": 0})


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, small_batches, name):
    vocab = ByteVocabulary.read(get_tokenizer_path(name))
    texts = ["", " ", "It's  we'LL\n\n  x \t", "<|endoftext|>"]
    texts += ["日本語 😀👍🏽 e\u0301 ½٣", "\0\x7f"]
    texts += [
        "a" * 30_001,
        "ab" * 5000 + "!" * 5000,
        " " * 5000 + "x",
        generate_text(1, 900, "de") * 700,
    ]
    code_points = [*range(0x3100), *range(0xA000, 0xAC00), *range(0x10000, 0x40000, 7)]
    texts += ["".join(f"a{chr(code)}'s {chr(code)} 1" for code in code_points)]
    encoded_df = encode_texts(documents(spark, list(enumerate(texts))), vocab)
    actual = rows(decode_ids(encoded_df, vocab).drop("text"))
    for (_, *result), text, ids in zip(
        actual, texts, encode_with_reference(vocab, texts), strict=True
    ):
        assert result == [ids, len(ids) // 4, text.encode()]


def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary):
    docs_df = with_extra_columns(
        documents(spark, [(1, None), (None, "a"), (2, "b"), (2, "b")]), "ids", "col"
    )
    decoded_df = decode_ids(
        with_extra_columns(encode_texts(docs_df, vocabulary), "decoded"), vocabulary
    )
    assert rows(decoded_df.select("doc_id", "n_tokens", "decoded", "col")) == [
        (None, 1, b"a", "col"),
        (1, 0, b"", "col"),
        *[(2, 1, b"b", "col")] * 2,
    ]
    assert (
        decode_ids(encode_texts(docs_df.limit(0), vocabulary), vocabulary).count() == 0
    )
    round_trip_df = round_trip(docs_df, vocabulary)
    assert rows(round_trip_df) == rows(decoded_df.select(round_trip_df.columns))
    assert round_trip(docs_df.limit(0), vocabulary).count() == 0


def test_invalid_ids_decode_to_null(spark, vocabulary):
    packed_ids = [None, b"\1\0\0", struct.pack("<2I", 64, 50_256), b""]
    packed_ids += [struct.pack("<I", 64), b"\xff" * 4]
    decoded_df = decode_ids(
        create_df(spark, "n int, ids binary", list(enumerate(packed_ids))), vocabulary
    )
    assert [row[2] for row in rows(decoded_df)] == [b"", None, None, b"", b"a", None]


def test_supplied_document_digests_match_reference(
    spark, supplied, vocabulary, monkeypatch
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 50_000)
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(supplied, "documents")
    )
    digests_df = token_digests(spark, supplied)
    assert get_physical_plan(digests_df).count("Arrow") == 1
    assert rows(digests_df) == [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            docs, encode_with_reference(vocabulary, [text for _, text in docs])
        )
    ]
