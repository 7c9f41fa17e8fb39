"""Vectorized handling of texts and ragged arrays inside a task."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20
REMEMBERED_BYTES = 16 * 2**20
_MIN_SLOTS = 2**21

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# The increment and the mixing steps of SplitMix64 (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class Words(NamedTuple):
    """The words of several texts: each once, their codes in order, and how many each text has."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Words":
        encoded = lists.flatten().dictionary_encode()
        counts = lists.value_lengths().fill_null(0).to_numpy()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """The runs of characters between ASCII white space."""
        trimmed = pc.ascii_trim_whitespace(texts)
        filled = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        return cls.from_lists(pc.ascii_split_whitespace(filled))

    def owners(self) -> np.ndarray:
        """The position of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def replaced(self, replacements: pa.Array) -> pa.Array:
        """Each text as the concatenation of what replaces its words."""
        return concat_runs(replacements.take(self.codes), self.counts)


def as_list(values: pa.Array) -> list:
    """Strings or bytes as Python objects, many times faster than by ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array without nulls, and the offsets that divide them."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`bytes_of`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_runs(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join consecutive runs of so many binary values."""
    data, offsets = to_byte_buffers(values)
    return from_byte_buffers(data, offsets[lengths_to_offsets(counts)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole value, summed over its blocks of eight bytes."""
    data, offsets = to_byte_buffers(words)
    lengths = np.diff(offsets)
    blocks = lengths // 8 + 1
    firsts = lengths_to_offsets(blocks)
    left = np.repeat(lengths + 8 * firsts[:-1], blocks) - np.arange(
        0, 8 * firsts[-1], 8
    )
    eights = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    mixed = eights[np.repeat(offsets[1:], blocks) - left] & _BYTE_MASKS.take(
        left, mode="clip"
    )
    mixed += left.view(np.uint64) * _SPLITMIX_INCREMENT
    for shift, factor in _SPLITMIX_ROUNDS:
        mixed ^= mixed >> shift
        mixed *= factor
    return np.add.reduceat(mixed, firsts[:-1])


def steps(count: int, size: int) -> Iterator[slice]:
    """Slices that cover ``count`` positions, ``size`` at a time."""
    return (slice(start, start + size) for start in range(0, count, size))


def batch_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes, which bound the memory of the work on them."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return (
        texts[start:end] for start, end in itertools.pairwise([0, *cuts, len(texts)])
    )


class WordCache:
    """A function of many different words that skips those that its task has lately seen.

    Words and results are held in Arrow buffers, at a fraction of the size of Python objects, and
    are forgotten once they outgrow ``REMEMBERED_BYTES``. A hash table with linear probing finds
    them, so a lookup costs no more when many words are known.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._known = self._results = pa.array([], pa.binary())
        self._slots = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        crowded = 2 * (len(self._known) + len(words)) >= len(self._slots)
        if crowded or self._known.nbytes + self._results.nbytes > REMEMBERED_BYTES:
            self._known, self._results = words[:0], pa.array([], pa.binary())
            self._slots = np.full(max(_MIN_SLOTS, 4 * len(words)), -1, np.int32)
        at = (word_hashes(words) % len(self._slots)).view(np.int64)
        places = self._find(words, at)
        unseen = np.flatnonzero(places < 0)
        places[unseen] = len(self._known) + np.arange(len(unseen))
        self._enter(places[unseen], at[unseen])
        new = words.take(unseen)
        self._known = pa.concat_arrays([self._known, new])
        self._results = pa.concat_arrays([self._results, self._compute(new)])
        return self._results.take(places)

    def _find(self, words: pa.Array, at: np.ndarray) -> np.ndarray:
        """Each word's place among the known ones, or -1."""
        places = np.full(len(words), -1)
        looking = np.arange(len(words))
        while len(looking):
            holders = self._slots[at]
            taken = np.flatnonzero(holders >= 0)
            looking = looking[taken]
            holders = holders[taken]
            at = at[taken]
            same = np.asarray(pc.equal(self._known.take(holders), words.take(looking)))
            places[looking[same]] = holders[same]
            looking = looking[~same]
            at = (at[~same] + 1) % len(self._slots)
        return places

    def _enter(self, places: np.ndarray, at: np.ndarray) -> None:
        while len(places):
            free = self._slots[at] < 0
            self._slots[at[free]] = places[free]
            lost = self._slots[at] != places
            places = places[lost]
            at = (at[lost] + 1) % len(self._slots)


def make_word_cache(compute: Callable[[list], Iterable[bytes]]) -> WordCache:
    """A :class:`WordMemory` for a function of Python objects."""
    return WordCache(lambda words: pa.array(list(compute(as_list(words))), pa.binary()))
