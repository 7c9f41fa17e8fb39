"""Linear models on sparse binary document features, stored as sets of ``term_ids``.

``theta[0]`` is the bias and ``theta[j]`` is the weight of term ``j``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberloom.operators.batches import derive_columns
from emberloom.operators.blocks import Blocks
from emberloom.operators.hinge import fit_hinge, sparse_steps
from emberloom.operators.svm import with_prediction
from emberloom.operators.terms import Vocabulary
from emberloom.sources.parameters import load_theta

_DOCUMENTS_PER_BLOCK = 4096


class _BinaryTermMatrix:
    """A sparse binary document-term matrix, with term 0 added to every document for the bias."""

    def __init__(self, term_ids: pa.ListArray) -> None:
        lengths = term_ids.value_lengths().to_numpy()
        self.terms = np.insert(
            term_ids.flatten().to_numpy(), np.cumsum(lengths) - lengths, 0
        )
        self.lengths = lengths + 1
        self.starts = np.cumsum(self.lengths) - self.lengths

    def scores(self, theta: np.ndarray) -> np.ndarray:
        return np.add.reduceat(theta[self.terms], self.starts)


class _TermDesignMatrix(_BinaryTermMatrix):
    """A :class:`_BinaryTermMatrix` over ``size`` terms, with weighted sums for training."""

    def __init__(self, size: int, term_ids: pa.ListArray) -> None:
        super().__init__(term_ids)
        self.columns = size + 1

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.terms, np.repeat(weights, self.lengths), self.columns)


def _pack_documents(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, len(batch), _DOCUMENTS_PER_BLOCK):
        # Copy the rows, because a zero-copy slice would retain the whole batch in the cache.
        block = batch.take(
            np.arange(start, min(start + _DOCUMENTS_PER_BLOCK, len(batch)))
        )
        yield block["term_ids"], block["target"].to_numpy()


def term_svm_fit(docs: DataFrame, size: int, c: float = 0.1) -> np.ndarray:
    """Fit a linear SVM to ``(term_ids, target)`` rows with a vocabulary of ``size`` terms.

    Tasks hold and return only vectors indexed by term, regardless of vocabulary size.
    """
    with Blocks(docs.select("term_ids", "target"), _pack_documents) as blocks:
        return fit_hinge(
            blocks, partial(_TermDesignMatrix, size), size, [c], sparse_steps, 3e-4
        )[0]


def term_svm_predict(docs: DataFrame, theta: np.ndarray) -> DataFrame:
    """Replace ``term_ids`` with ``margin`` and ``prediction``."""

    def compute_margins(term_ids: pa.ListArray) -> list[np.ndarray]:
        return [_BinaryTermMatrix(term_ids).scores(theta)]

    return with_prediction(
        derive_columns(docs, "term_ids", compute_margins, "margin double")
    )


def load_term_model(
    parameters: DataFrame, name: str, vocabulary: Vocabulary
) -> np.ndarray:
    """Load a stored model and validate that it has exactly one weight per term."""
    return load_theta(parameters, name, vocabulary.size)


def classify_texts(
    docs: DataFrame, text: str, vocabulary: Vocabulary, theta: np.ndarray
) -> DataFrame:
    """Replace the raw ``text`` column with ``margin`` and ``prediction``."""
    return term_svm_predict(vocabulary.encode(docs, text).drop("term_sequence"), theta)
