"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once."""

import functools
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from emberloom.llm.arrays import (
    WordCache,
    Words,
    as_list,
    from_byte_buffers,
    to_byte_buffers,
    steps,
)

_WORD_BATCH_SIZE = 256
_SEPARATOR = "^"
_VALIDATION_TEXT = " Two  Words,\tone\r\nline 42 "

# A plain word is a sequence of Latin-1 letters with at most one trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = ".,;:!?"
_PLAIN_WORD = rf"\A[{_LETTERS}]+[{_MARKS}]?\z"


class WordTokenizer:
    """Wrapper for a tokenizer that discards whitespace and encodes each word independently.

    The definition is serialized with the task, so executors do not need the tokenizer file.
    Normalization and pre-tokenization cost more than merging, so plain words take a fast path
    directly to the model, provided a validation check shows that it produces the same token ids.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = self._load()
        per_word_ids = [
            token_id
            for word in _VALIDATION_TEXT.split()
            for token_id in _encode_text(tokenizer, word)
        ]
        separator_ids = _encode_text(tokenizer, _SEPARATOR)
        if (
            _encode_text(tokenizer, _VALIDATION_TEXT) != per_word_ids
            or len(separator_ids) != 1
        ):
            raise ValueError(
                f"The tokenizer in {path} does not encode words independently."
            )
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._separator_id = separator_ids[0]
        self.end_id = end_id
        self.id_type = np.min_scalar_type(max(end_id, *vocabulary.values()))
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._spelling = None
        if (
            suffix
            and tokenizer.normalizer is not None
            and tokenizer.pre_tokenizer is not None
        ):
            word_end_ids = [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
            self._ends_piece[word_end_ids] = True
            self._spelling = _spelling(tokenizer)
            if not self._agrees_on_plain_words(tokenizer):
                self._spelling = None

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _agrees_on_plain_words(self, tokenizer: Tokenizer) -> bool:
        """Check that letters of either case form one pre-token and trailing punctuation another."""
        samples = [*_LETTERS, _LETTERS, _LETTERS[::-1]]
        ids = _encode_text(tokenizer, " ".join(samples))
        lowercased = pc.ascii_lower(" ".join(samples)).as_py()
        joined, spaced = (
            " ".join(_LETTERS + sep + mark for mark in _MARKS) for sep in ("", " ")
        )
        return (
            ids
            == _encode_text(
                _without_normalization(tokenizer), lowercased.translate(self._spelling)
            )
            and self._ends_piece[ids].sum() == len(samples)
            and _encode_text(tokenizer, joined) == _encode_text(tokenizer, spaced)
        )

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & bool(
            self._spelling
        )

    def _parts(self, words: pa.Array) -> Words:
        """Split plain words into ASCII-lowercased letters and punctuation; leave others intact."""
        data, offsets = to_byte_buffers(words)
        is_plain = self._are_plain(words)
        last_offsets = offsets[1:] - 1
        has_punct = is_plain & np.isin(data[last_offsets], list(_MARKS.encode()))
        lowercased, _ = to_byte_buffers(
            pc.if_else(is_plain, pc.ascii_lower(words), words)
        )
        part_offsets = np.insert(
            offsets, np.flatnonzero(has_punct) + 1, last_offsets[has_punct]
        )
        parts = (
            from_byte_buffers(lowercased, part_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        return Words(parts.dictionary, parts.indices.to_numpy(), 1 + has_punct)

    def _encode_plain(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Encode letter-only words, each a single pre-token, and split at end-of-word tokens."""
        word_list = as_list(words)
        id_batches = [np.zeros(0, self.id_type)]
        for batch_slice in steps(len(word_list), _WORD_BATCH_SIZE):
            normalized = " ".join(word_list[batch_slice]).translate(self._spelling)
            id_batches.append(
                np.array(_encode_text(tokenizer, normalized), self.id_type)
            )
        ids = np.concatenate(id_batches)
        end_offsets = np.flatnonzero(self._ends_piece[ids]) + 1
        return from_byte_buffers(ids, np.r_[0, end_offsets] * ids.itemsize)

    def _encode_others(self, tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
        """Encode each batch in one call, or word by word if any word contains the separator id."""
        for batch_slice in steps(len(words), _WORD_BATCH_SIZE):
            batch = words[batch_slice]
            ids = np.array(
                _encode_text(tokenizer, f" {_SEPARATOR} ".join([*batch, ""])),
                self.id_type,
            )
            sep_indices = np.flatnonzero(ids == self._separator_id)
            if len(sep_indices) == len(batch):
                offsets = (
                    np.r_[0, sep_indices - np.arange(len(sep_indices))] * ids.itemsize
                )
                yield from as_list(
                    from_byte_buffers(np.delete(ids, sep_indices), offsets)
                )
            else:
                yield from (
                    np.array(_encode_text(tokenizer, word), self.id_type).tobytes()
                    for word in batch
                )

    def _encode_parts(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        is_plain = self._are_plain(words)
        plain_ids = self._encode_plain(
            _without_normalization(tokenizer), words.filter(is_plain)
        )
        other_ids = list(
            self._encode_others(tokenizer, as_list(words.filter(~is_plain)))
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, pa.array(other_ids, pa.binary())]).take(
            indices
        )

    def encoder(self) -> Callable[[Words], pa.Array]:
        """Return a per-task function that maps :class:`Words` to each text's packed token ids."""
        token_cache = WordCache(functools.partial(self._encode_parts, self._load()))

        def encode(words: Words) -> pa.Array:
            parts = self._parts(words.distinct)
            return words.replaced(parts.replaced(token_cache(parts.distinct)))

        return encode


def _spelling(tokenizer: Tokenizer) -> list[str]:
    """Build a translation table from each letter to its normalized, pre-tokenized form."""
    table = list(map(chr, range(256)))
    for letter in _LETTERS:
        normalized = tokenizer.normalizer.normalize_str(letter)
        pre_tokens = (
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )
        table[ord(letter)] = "".join(pre_tokens)
    return table


def _without_normalization(tokenizer: Tokenizer) -> Tokenizer:
    """Return a tokenizer with the same model for already normalized, space-separated pre-tokens."""
    whitespace_tokenizer = Tokenizer(tokenizer.model)
    whitespace_tokenizer.pre_tokenizer = WhitespaceSplit()
    return whitespace_tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
