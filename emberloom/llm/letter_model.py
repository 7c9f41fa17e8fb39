"""Language identification with a naive Bayes model over hashed byte trigrams."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberloom.functions.matrices import to_column
from emberloom.llm.arrays import batch_by_bytes, steps
from emberloom.llm.frames import sanitize_utf8
from emberloom.llm.tasks import map_texts, sum_over_tasks
from emberloom.sources.tables import collect_model

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SLOT_BITS = 16
_SLOTS = 2**_SLOT_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)
# Smoothing weights: expected fractions of trigrams from other known languages and from noise.
_BORROWED, _NOISE = 0.05, 0.01
_LOG_PROB_FLOOR = -100.0


def _trigram_slots(text: str) -> np.ndarray:
    """Return the hash slot of the trigram centred on each letter byte."""
    letters = text.lower().encode().translate(_LETTERS_ONLY)
    windows = np.ndarray(len(letters), "<u4", b" " + letters + b"   ", strides=(1,))
    slots = (windows & 0xFFFFFF) * _GOLDEN_RATIO >> (32 - _SLOT_BITS)
    return slots.compress(np.frombuffer(letters, np.uint8) != _SPACE)


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of trigram slots for each class.

    The last class, ``und``, has a uniform trigram distribution. It scores highest for text that
    matches none of the known languages.
    """

    classes: tuple[str, ...]
    log_probabilities: np.ndarray

    def _evidence(self, text: str) -> np.ndarray:
        slots = _trigram_slots(text)
        scores = np.zeros(len(self.classes))
        if not len(slots):
            scores[:-1] = _LOG_PROB_FLOOR
            return scores
        for batch_slice in steps(len(slots), _SLOTS):
            log_probs = self.log_probabilities.take(slots[batch_slice], axis=0)
            scores += np.ones(len(log_probs), np.float32) @ log_probs
        return (scores - scores.max()) / math.sqrt(len(slots))

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return an array column of per-class log likelihoods, relative to the best class.

        Trigrams overlap and words repeat, so the sum is divided by the square root of the trigram
        count. This lets other signals influence short texts. Text without letters is ``und``.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return to_column(
                np.array([self._evidence(text) for text in texts.to_pylist()])
            )

        return map_texts(sanitize_utf8(text), score_batch, "array<double>")


def fit_trigram_model(labelled_df: DataFrame) -> TrigramModel:
    """Fit a model by counting the trigrams of all ``(text, lang)`` rows in one pass.

    Rows with a null or ``und`` label are skipped, as are languages whose texts have no letters. If
    none remain, ``und`` is the only class. More than ``MAX_LANGUAGES`` labels raise an error.
    """
    train_df = labelled_df.filter(F.col("lang") != UNDETERMINED)
    labels = collect_model(
        train_df.select("lang").distinct(), "languages", MAX_LANGUAGES
    )
    languages = sorted(labels["lang"].to_pylist())

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((len(languages), _SLOTS))
        for batch in batches:
            for label in batch["lang"].unique():
                lang_counts = counts[languages.index(label.as_py())]
                for texts in batch_by_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], label))
                ):
                    slots = np.concatenate(
                        [_trigram_slots(text) for text in texts.to_pylist()]
                    )
                    lang_counts += np.bincount(slots, minlength=_SLOTS)
        return counts

    train_df = train_df.select("lang", sanitize_utf8("text").alias("text"))
    counts = sum_over_tasks(train_df, count_trigrams, len(languages) * _SLOTS).reshape(
        -1, _SLOTS
    )
    observed_indices = np.flatnonzero(counts.any(axis=1))
    probs = counts[observed_indices] / counts[observed_indices].sum(
        axis=1, keepdims=True
    )
    pooled_probs = probs.sum(axis=0) / max(len(observed_indices), 1)
    smoothed_probs = (
        (1 - _BORROWED - _NOISE) * probs + _BORROWED * pooled_probs + _NOISE / _SLOTS
    )
    log_probs = np.log(np.vstack([smoothed_probs, np.full(_SLOTS, 1 / _SLOTS)]))
    classes = (*(languages[i] for i in observed_indices), UNDETERMINED)
    return TrigramModel(classes, np.ascontiguousarray(log_probs.T, np.float32))
