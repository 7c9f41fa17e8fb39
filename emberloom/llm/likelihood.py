"""Document fluency scoring by pseudo-likelihood under a masked language model of the corpus.

Each token is masked in turn and predicted from its left and right context, and the log
probabilities are summed (Salazar et al., *Masked language model scoring*, 2020). A token is a
frequent word or a subword of a rare one. Words are split on ASCII whitespace and keep their case
and punctuation, which mark sentence boundaries. The model learns any frequent pattern, including
noise, so train it on a clean corpus to rank a noisy one.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.functions.evaluation import once
from emberloom.llm.arrays import (
    Words,
    to_byte_buffers,
    lengths_to_offsets,
    batch_by_bytes,
    expand_ranges,
    steps,
)
from emberloom.llm.frames import sanitize_utf8
from emberloom.llm.tasks import map_texts, sum_over_tasks
from emberloom.llm.window_network import WindowNetwork
from emberloom.session import checkpoint_with_metrics

# Each byte has a word-internal token and a word-final token, whose id is offset by this value.
_WORD_END = 256
_BYTE_TOKENS = 2 * _WORD_END
_PIECE_BYTES = 3
_BATCH_SIZE = 1024
# Each step updates all weights and each task returns them, so batch and task sizes scale with them.
_TOKENS_PER_EXAMPLE = 4
_EXAMPLES_PER_WEIGHT = 4


def _split_subwords(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte tokens, subword codes, subword lengths and subword count per word."""
    data, offsets = to_byte_buffers(words)
    byte_ids = data.astype(np.int32)
    byte_ids[offsets[1:] - 1] += _WORD_END
    counts = -(-np.diff(offsets) // _PIECE_BYTES)
    starts = np.repeat(offsets[:-1], counts) + _PIECE_BYTES * expand_ranges(
        np.zeros_like(counts), counts
    )
    codes = lengths = np.diff(starts, append=len(data))
    for i in range(_PIECE_BYTES):
        codes = codes * _BYTE_TOKENS + byte_ids.take(starts + i, mode="clip") * (
            i < lengths
        )
    return byte_ids, codes, lengths, counts


def _lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary that can encode any word: bytes, then ``pieces``, then ``frequent`` words.

    Rare words are split into three-byte subwords, and unknown subwords fall back to byte tokens.
    Tokens mark the end of a word, so distinct words never have the same token sequence.
    """

    frequent: pa.Array
    pieces: pa.Array

    @property
    def size(self) -> int:
        return _BYTE_TOKENS + len(self.pieces) + len(self.frequent)

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words, returning the flattened token ids and the token count per word."""
        word_ids = _lookup_indices(words, self.frequent)
        is_rare = word_ids < 0
        rare_tokens, codes, lengths, piece_counts = _split_subwords(
            words.filter(is_rare)
        )
        piece_ids = _lookup_indices(pa.array(codes), self.pieces)
        starts = lengths_to_offsets(lengths)[:-1]
        in_vocab = piece_ids >= 0
        rare_tokens[starts[in_vocab]], lengths[in_vocab] = (
            _BYTE_TOKENS + piece_ids[in_vocab],
            1,
        )
        counts = np.ones(len(words), np.int64)
        counts[is_rare] = np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(piece_counts)]
        )
        tokens = np.repeat(_BYTE_TOKENS + len(self.pieces) + word_ids, counts)
        tokens[np.repeat(is_rare, counts)] = rare_tokens[expand_ranges(starts, lengths)]
        return tokens, counts

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize pre-split texts, returning flattened token ids and the token count per text."""
        tokens, counts = self.spell(words.distinct)
        starts = lengths_to_offsets(counts)[words.codes]
        counts = counts[words.codes]
        return tokens[expand_ranges(starts, counts)], np.diff(
            lengths_to_offsets(counts)[lengths_to_offsets(words.counts)]
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network and its lexicon. Model size is proportional to lexicon size."""

    lexicon: Lexicon
    network: WindowNetwork
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, byte count (with a space per word) and log probability."""
        words = Words.split(texts)
        tokens, counts = self.lexicon.encode(words)
        scores = self.network.log_probabilities(
            self.weights, *self.network.lay_out(tokens, counts)
        )
        word_bytes = pc.binary_length(words.distinct).to_numpy()[words.codes] + 1
        by_text = (words.owners(), word_bytes), (
            np.repeat(np.arange(len(texts)), counts),
            scores,
        )
        sums = [
            np.bincount(ids, values, len(texts)).astype(float)
            for ids, values in by_text
        ]
        return pa.StructArray.from_arrays(
            [words.counts, *sums], ["words", "bytes", "sum"]
        )


def _iter_word_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    return (
        Words.split(texts)
        for batch in batches
        for texts in batch_by_bytes(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        partial_counts = (
            pa.table({"word": words.distinct, "n": np.bincount(words.codes)})
            for words in _iter_word_batches([batch])
        )
        grouped = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        yield from grouped.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        _, codes, _, piece_counts = _split_subwords(batch["word"])
        subwords = pa.table(
            {"piece": codes, "n": np.repeat(batch["n"].to_numpy(), piece_counts)}
        )
        grouped = subwords.group_by("piece", use_threads=False)
        yield from grouped.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _collect_frequent_keys(counts_df: DataFrame, key: str, min_count: int) -> pa.Array:
    """Collect the keys whose count ``n`` is at least ``min_count``, most frequent first."""
    frequent = counts_df.filter(F.col("n") >= min_count).toArrow()
    return frequent.sort_by([("n", "descending"), (key, "ascending")])[
        key
    ].combine_chunks()


def _fit_lexicon(
    texts_df: DataFrame, min_count: int | None
) -> tuple[Lexicon, np.ndarray]:
    """Build the lexicon from exact word counts and return it with its token frequencies."""
    sum_n = F.sum("n").alias("n")
    counts_df = (
        texts_df.mapInArrow(_count_words, "word string, n bigint")
        .groupBy("word")
        .agg(sum_n)
    )
    counts_df, metrics = checkpoint_with_metrics(counts_df, words=F.sum("n"))
    if min_count is None:
        min_count = max(2, math.ceil(math.sqrt(metrics["words"] or 0) / 32))
    rare_df = counts_df.filter(F.col("n") < min_count)
    pieces_df = (
        rare_df.mapInArrow(_count_subwords, "piece bigint, n bigint")
        .groupBy("piece")
        .agg(sum_n)
    )
    lexicon = Lexicon(
        _collect_frequent_keys(counts_df, "word", min_count),
        _collect_frequent_keys(pieces_df, "piece", min_count),
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        token_counts = np.zeros(lexicon.size)
        for batch in batches:
            tokens, lengths = lexicon.spell(batch["word"])
            np.add.at(
                token_counts, tokens, np.repeat(batch["n"].to_numpy() * 1.0, lengths)
            )
        return token_counts

    return lexicon, sum_over_tasks(counts_df, count_tokens, lexicon.size)


def _train_partition(
    model: MaskedModel,
    mask_rate: float,
    rate: float,
    seed: tuple,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on a partition and return the weights scaled by the example count, then that count."""
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    batch_size = max(_BATCH_SIZE, model.network.tokens // _TOKENS_PER_EXAMPLE)

    def iter_masked_batches() -> Iterator[tuple]:
        for words in _iter_word_batches(batches):
            sequence, positions = model.network.lay_out(*model.lexicon.encode(words))
            masked = rng.permutation(positions[rng.random(len(positions)) < mask_rate])
            yield from (
                (sequence, masked[batch]) for batch in steps(len(masked), batch_size)
            )

    weights, num_examples = model.network.train(
        model.weights, iter_masked_batches(), rate
    )
    return np.append(weights.astype(float), 1.0) * num_examples


def train_masked_model(
    docs_df: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    mask_rate: float = 1.0,
    epochs: int = 1,
    shares: int = 3,
    learning_rate: float = 0.01,
    seed: int = 0,
    min_count: int | None = None,
) -> MaskedModel:
    """Train on each full ``text``, masking every token in turn, or a ``mask_rate`` fraction.

    Words that occur at least ``min_count`` times get their own token, as do subwords of the other
    words that meet the same threshold. ``network`` gets enough classes to cover the lexicon.
    ``min_count`` defaults to ``sqrt(word count) / 32``, with a minimum of 2, so a larger corpus has
    both a larger vocabulary and more training examples per token.

    Each epoch processes the corpus in ``shares`` splits. Every task trains on its rows of a split,
    then the weights are combined by federated averaging (McMahan et al., 2017). Null texts are
    treated as empty and duplicate rows all count. A corpus without words yields a uniform model.
    """
    texts_df = docs_df.select(sanitize_utf8("text").alias("text"))
    lexicon, token_counts = _fit_lexicon(texts_df, min_count)
    network = replace(
        network, classes=max(network.classes, math.isqrt(lexicon.size - 1) + 1)
    )
    token_counts = np.pad(token_counts, (0, network.tokens - lexicon.size))
    model = MaskedModel(lexicon, network, network.initial_weights(token_counts, seed))
    cores = docs_df.sparkSession.sparkContext.defaultParallelism
    waves = 1 + int(
        token_counts.sum() / shares / cores / _EXAMPLES_PER_WEIGHT / len(model.weights)
    )
    for step in range(epochs * shares):
        split_df = texts_df.filter(
            F.pmod(F.xxhash64("text"), F.lit(shares)) == step % shares
        )
        rate = learning_rate * (1 - step / (epochs * shares))
        train_fn = functools.partial(
            _train_partition, model, mask_rate, rate, (seed, step)
        )
        total = sum_over_tasks(
            split_df.coalesce(waves * cores), train_fn, len(model.weights) + 1
        )
        if total[-1]:
            model = MaskedModel(
                lexicon, network, (total[:-1] / total[-1]).astype(np.float32)
            )
    return model


def score_documents(docs_df: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``log_likelihood``, ``n_tokens``, ``pseudo_perplexity`` and ``bits_per_byte``.

    The last two are low for fluent text, and ``bits_per_byte`` is comparable across languages with
    different word lengths. ``n_tokens`` and the perplexity count words, not subwords. Texts are
    scored without truncation and without a shuffle. A null or blank text has no tokens, a log
    likelihood of 0, and null perplexity and bits per byte. Duplicate rows are each scored, and
    empty input gives empty output.
    """
    return_type = "struct<words: int, bytes: double, sum: double>"
    scores = once(map_texts(sanitize_utf8("text"), model.score, return_type))
    n_words, n_bytes, total = (
        F.col("log_likelihood")[name] for name in ("words", "bytes", "sum")
    )
    return docs_df.withColumn("log_likelihood", scores).withColumns(
        {
            "log_likelihood": total,
            "n_tokens": n_words.cast("bigint"),
            "pseudo_perplexity": F.exp(-F.try_divide(total, n_words)),
            "bits_per_byte": -F.try_divide(total, n_bytes) / math.log(2),
        }
    )
