"""Stem raw messages and encode them as term IDs from an ``(id, text)`` vocabulary."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberloom.functions.matrices import to_list_array
from emberloom.functions.stemming import stem_words
from emberloom.functions.text import clean_tokens, normalize_text
from emberloom.operators.batches import derive_columns
from emberloom.operators.joins import fits_broadcast, join_dimension
from emberloom.operators.ordering import top_rows
from emberloom.operators.words import count_words
from emberloom.session import checkpoint
from emberloom.sources.tables import create_df_from_arrays


def _with_words(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumn("words", clean_tokens(normalize_text(text))).drop(text)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _with_stems(docs: DataFrame, text: str, keep_words: bool = False) -> DataFrame:
    """Replace ``text`` with a ``stems`` array. Stemming runs map-side, without a shuffle."""
    stem_cache = {}

    def stem_batch(words: pa.Array) -> list[pa.Array]:
        flat_stems = stem_words(words.flatten(), stem_cache).dictionary_decode()
        return [to_list_array(flat_stems, _list_lengths(words))]

    tokenized = _with_words(docs, text)
    return derive_columns(
        tokenized, "words", stem_batch, "stems array<string>", keep_words
    )


def stem_corpus(docs: DataFrame, text: str) -> DataFrame:
    """Explode ``text`` into one ``(pos, word, stem)`` row per cleaned word; ``pos`` starts at 0."""
    other_cols = docs.drop(text).columns
    stemmed = _with_stems(docs, text, keep_words=True).toDF(*other_cols, "word", "stem")
    pairs = F.posexplode(F.arrays_zip("word", "stem")).alias("pos", "pair")
    return stemmed.select(*other_cols, pairs).select(*other_cols, "pos", "pair.*")


def build_vocabulary(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Return the ``size`` most frequent stems as ``(term_id, stem, n)`` rows.

    IDs are assigned from 1 in byte order. Words are counted first so that each distinct word is
    stemmed only once.
    """
    words = _with_words(docs.select(text), text).select(
        F.explode_outer("words").alias("word")
    )
    stemmed = derive_columns(
        count_words(words.dropna()),
        "word",
        lambda unique_words: [stem_words(unique_words, {}).dictionary_decode()],
        "stem string",
    )
    counts = stemmed.groupBy("stem").agg(F.sum("n").alias("n"))
    top_stems = top_rows(counts, size, F.desc("n"), F.desc("stem")).drop("place")
    return top_rows(top_stems, size, "stem").withColumnRenamed("place", "term_id")


def encode_terms(
    stems: DataFrame, vocabulary: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``term_id`` of each ``stem``, dropping unknown stems unless ``how`` is ``left``."""
    terms = vocabulary.select(
        F.col("text").alias("stem"), F.col("id").cast("int").alias("term_id")
    )
    return join_dimension(stems, terms, "stem", how, costly=True)


def _sequences_by_broadcast(
    docs: DataFrame, text: str, stem_to_id: Broadcast
) -> DataFrame:
    stem_cache = {}

    def encode(words: pa.Array) -> list[pa.Array]:
        stems = stem_words(words.flatten(), stem_cache)
        lookup = pa.array(
            list(map(stem_to_id.value.get, stems.dictionary.to_pylist())), pa.int32()
        )
        ids = lookup.take(stems.indices)
        doc_indices = words.value_parent_indices().filter(ids.is_valid()).to_numpy()
        return [
            to_list_array(
                ids.drop_null(), np.bincount(doc_indices, minlength=len(words))
            )
        ]

    return derive_columns(
        _with_words(docs, text), "words", encode, "term_sequence array<int>"
    )


def _sequences_by_join(docs: DataFrame, text: str, vocabulary: DataFrame) -> DataFrame:
    """Encode ``text`` as ``term_sequence`` by joining with the vocabulary.

    Row IDs are assigned and checkpointed first so that duplicate rows stay separate across retries.
    """
    rows = checkpoint(
        _with_stems(docs, text).withColumn("_row", F.monotonically_increasing_id())
    )
    stems = rows.select("_row", F.posexplode_outer("stems").alias("pos", "stem"))
    matched_term = F.when(F.col("term_id").isNotNull(), F.struct("pos", "term_id"))
    sequence = F.sort_array(F.collect_list(matched_term))["term_id"].alias(
        "term_sequence"
    )
    sequences = encode_terms(stems, vocabulary, "left").groupBy("_row").agg(sequence)
    return rows.drop("stems").join(sequences, "_row").drop("_row")


class Vocabulary:
    """Unique stems ``(id, text)`` with contiguous IDs starting at 1, validated on creation.

    A vocabulary small enough to broadcast is applied in the stemming tasks to avoid a shuffle.
    Larger vocabularies fall back to a join.
    """

    def __init__(self, entries: DataFrame) -> None:
        self.entries, self._id_of = entries, None
        if fits_broadcast(entries):
            ids, stems = entries.select("id", "text").toArrow().to_pydict().values()
            self._id_of = entries.sparkSession.sparkContext.broadcast(
                dict(zip(stems, ids))
            )
            self.size = len(set(stems))
            is_valid = sorted(ids) == list(range(1, self.size + 1))
        else:
            counts = F.count("*"), F.count_distinct("id"), F.count_distinct("text")
            self.size, *stats = entries.agg(*counts, F.max("id"), F.min("id")).first()
            is_valid = stats == [self.size, self.size, self.size, 1]
        if not is_valid:
            raise ValueError(
                "A vocabulary needs different terms, numbered from 1 without gaps."
            )

    def encode(self, docs: DataFrame, text: str) -> DataFrame:
        """Replace ``text`` with ``term_sequence`` and its sorted, deduplicated ``term_ids``.

        Out-of-vocabulary terms are dropped. All input rows are preserved, including duplicates.
        """
        if self._id_of is None:
            encoded = _sequences_by_join(docs, text, self.entries)
        else:
            encoded = _sequences_by_broadcast(docs, text, self._id_of)
        return encoded.withColumn(
            "term_ids", F.sort_array(F.array_distinct("term_sequence"))
        )


def top_terms(vocabulary: Vocabulary, theta: np.ndarray, n: int = 15) -> DataFrame:
    """Return the top ``n`` terms by weight as ``(place, term_id, stem, weight)`` rows.

    Ties are broken by ascending term ID.
    """
    terms = vocabulary.entries.selectExpr("int(id) AS term_id", "text AS stem")
    ids = np.arange(1, len(theta))
    weights = create_df_from_arrays(
        terms.sparkSession, "term_id int, weight double", ids, theta[1:]
    )
    return top_rows(terms.join(weights, "term_id"), n, F.desc("weight"), "term_id")
