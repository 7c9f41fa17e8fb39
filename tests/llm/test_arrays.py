"""Tests for the per-task cache of encoded words."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from emberloom.llm import arrays


def _make_cached_reverser(cache_misses: list):
    def reverse(words: list[bytes]) -> list[bytes]:
        cache_misses.extend(words)
        return [word[::-1] for word in words]

    cached_reverse = arrays.make_word_cache(reverse)
    return lambda words: cached_reverse(pa.array(words, pa.binary())).to_pylist()


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(max_size=2), unique=True)))
def test_each_word_is_computed_once(batches):
    cache_misses = []
    reverse = _make_cached_reverser(cache_misses)
    for words in batches:
        assert reverse(words) == [word[::-1] for word in words]
    assert sorted(cache_misses) == sorted(set().union(*batches))


def test_cache_size_is_measured_in_bytes(monkeypatch):
    monkeypatch.setattr(arrays, "REMEMBERED_BYTES", 1000)
    cache_misses, long_word = [], b"x" * 600
    reverse = _make_cached_reverser(cache_misses)
    assert reverse([b"ab"]) == [b"ba"]
    assert reverse([long_word, b"ab"]) == [long_word, b"ba"]
    assert reverse([b"ab"]) == [b"ba"]
    assert cache_misses == [b"ab", long_word, b"ab"]


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        arrays, "word_hashes", lambda words: np.full(len(words), 2**64 - 1)
    )
    cache_misses = []
    reverse = _make_cached_reverser(cache_misses)
    assert reverse([b"ab", b"cd", b""]) == [b"ba", b"dc", b""]
    assert reverse([b"", b"ef", b"ab", b"cd"]) == [b"", b"fe", b"ba", b"dc"]
    assert cache_misses == [b"ab", b"cd", b"", b"ef"]


def test_word_hash_uses_every_byte_and_ignores_adjacent_words():
    words = [
        bytes(prefix_len) + b"x" + bytes(suffix_len)
        for prefix_len in range(20)
        for suffix_len in range(20)
    ] + [b""]
    hashes = arrays.word_hashes(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert arrays.word_hashes(pa.array(words[::-1])[5:]).tolist() == hashes[::-1][5:]
