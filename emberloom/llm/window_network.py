"""A small neural network that predicts a token from its left and right context.

The context embeddings feed a single hidden layer (Bengio et al., *A neural probabilistic
language model*, 2003). The output is a two-level hierarchical softmax over classes and their members
(Goodman, *Classes for fast maximum entropy training*, 2001), so an exact probability requires only
``2 * sqrt(vocab_size)`` logits.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from emberloom.llm.arrays import steps

_MAX_ODDS = math.exp(60)
# Process positions and weights in chunks small enough to keep intermediates in the CPU cache.
_SCORE_BATCH_SIZE = 2048
_UPDATE_CHUNK_SIZE = 2**15
# At this tile size, BLAS multiplies directly without first copying both matrices.
_TILE_ROWS = 128
# Added to every gradient so the Adam moments of unused weights don't decay into slow denormals.
_SLOPE_OFFSET = 1e-15


class Layers(NamedTuple):
    """Per-layer views into a flat weight or gradient vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray


class _Matrices(NamedTuple):
    """Like :class:`Layers`, with each bias as the last row of its matrix."""

    embeddings: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class _ExampleBatch(NamedTuple):
    """Context windows, their class and member targets, and the row slice for each target class.

    ``classes`` and ``members`` are flat indices into a logits matrix with one row per window.
    """

    windows: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    runs: list[tuple[int, slice]]


def _split_tiles(rows: np.ndarray) -> np.ndarray:
    return (
        rows[None]
        if len(rows) % _TILE_ROWS
        else rows.reshape(-1, _TILE_ROWS, rows.shape[1])
    )


def _tiled_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix``, tiling by rows where possible."""
    return (_split_tiles(rows) @ matrix).reshape(len(rows), -1)


def _tiled_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right``, tiling by rows where possible."""
    if len(left) % _TILE_ROWS:
        return left.T @ right
    return (_split_tiles(left).mT @ _split_tiles(right)).sum(axis=0)


def _scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Apply ``table[indices] += updates``, accumulating over duplicate indices."""
    if table.shape[1] % 2 == 0:
        # View column pairs as complex numbers to update two columns per index lookup.
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        updates = updates.view(complex_dtype)
    for column, values in zip(table.T, updates.T):
        np.add.at(column, indices, values)


def _softmax_terms(
    logits: np.ndarray, target_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Exponentiate ``logits`` in place, clipping if needed. Return target values and row sums."""
    with np.errstate(over="ignore", invalid="ignore"):
        exp_logits = np.exp(logits, out=logits)
        target_exp = exp_logits.take(target_idx)
        sum_exp = _row_sums(exp_logits)
    # With target values this large, any terms below the lower clip bound are lost to rounding.
    if sum_exp.max() < _MAX_ODDS and target_exp.min() > _MAX_ODDS**-0.5:
        return target_exp, sum_exp
    np.clip(exp_logits, 1 / _MAX_ODDS, _MAX_ODDS, out=exp_logits)
    return exp_logits.take(target_idx), _row_sums(exp_logits)


def _hidden_layer(
    matrices: _Matrices, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the layer's inputs, and its activations plus a ones column for the next layer's bias."""
    inputs = matrices.embeddings.take(windows, axis=0).reshape(len(windows), -1)
    preactivations = _tiled_matmul(inputs, matrices.hidden[:-1])
    preactivations += matrices.hidden[-1]
    hidden = np.empty(
        (len(preactivations), preactivations.shape[1] + 1), preactivations.dtype
    )
    hidden[:, :-1], hidden[:, -1] = np.tanh(preactivations, out=preactivations), 1
    return inputs, hidden


def _member_scores(
    weights: np.ndarray, hidden: np.ndarray, runs: list, out: np.ndarray
) -> None:
    for class_id, run in runs:
        np.matmul(hidden[run], weights[class_id], out=out[run])


def _target_log_probs(logits: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
    target_exp, sum_exp = _softmax_terms(logits, target_idx)
    return np.log(target_exp) - np.log(sum_exp)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _backward(
    logits: np.ndarray, target_idx: np.ndarray, num_examples: int
) -> np.ndarray:
    """Overwrite ``logits`` with the unscaled gradient of the mean cross-entropy loss.

    Return the per-row scale factors that the caller must apply to get the true gradient.
    """
    target_exp, sum_exp = _softmax_terms(logits, target_idx)
    logits.put(target_idx, target_exp - sum_exp)
    return 1 / (sum_exp[:, None] * num_examples)


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture with vocabulary size ``classes**2`` and ``reach`` tokens on each side."""

    classes: int = 64
    reach: int = 4
    embedding_width: int = 16
    hidden_width: int = 32

    @property
    def tokens(self) -> int:
        """The vocabulary size, which is also the padding token ID."""
        return self.classes**2

    def _shapes(self) -> list[tuple]:
        return [
            (self.tokens + 1, self.embedding_width),
            (2 * self.reach * self.embedding_width + 1, self.hidden_width),
            (self.hidden_width + 1, self.classes),
            (self.classes, self.hidden_width + 1, self.classes),
        ]

    def _matrices(self, weights: np.ndarray) -> _Matrices:
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return _Matrices(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def layers(self, weights: np.ndarray) -> Layers:
        embeddings, *dense_layers = self._matrices(weights)
        parts = (
            matrix[..., rows, :] for matrix in dense_layers for rows in (slice(-1), -1)
        )
        return Layers(embeddings, *parts)

    def initial_weights(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        counts = token_counts.reshape(self.classes, self.classes) + 0.01
        layers.class_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
        layers.member_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def lay_out(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad around texts of the given lengths. Return the sequence and the token positions."""
        pad_offsets = self.reach * np.arange(1, len(lengths) + 1)
        positions = np.arange(len(tokens)) + np.repeat(pad_offsets, lengths)
        sequence = np.full(
            len(tokens) + self.reach * (len(lengths) + 1), self.tokens, np.int32
        )
        sequence[positions] = tokens
        return sequence, positions

    def _by_class(self, sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.argsort(
            (sequence[positions] // self.classes).astype(np.uint16), kind="stable"
        )

    def _examples(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[slice, _ExampleBatch]]:
        """Yield ``(slice, examples)`` per batch. ``positions`` must be sorted by target class."""
        context_offsets = np.r_[-self.reach : 0, 1 : self.reach + 1][:, None]
        row_offsets = self.classes * np.arange(_SCORE_BATCH_SIZE)
        for batch in steps(len(positions), _SCORE_BATCH_SIZE):
            batch_positions = positions[batch]
            targets = sequence.take(batch_positions)
            offsets = row_offsets[: len(batch_positions)]
            classes = targets // self.classes
            members = targets - classes * self.classes
            starts = [0, *((classes[1:] != classes[:-1]).nonzero()[0] + 1).tolist()]
            runs = zip(
                classes[starts].tolist(),
                map(slice, starts, [*starts[1:], len(batch_positions)]),
            )
            windows = sequence.take(batch_positions + context_offsets).T.astype(
                np.intp, order="C"
            )
            yield batch, _ExampleBatch(
                windows, offsets + classes, offsets + members, list(runs)
            )

    def log_probabilities(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of the token at each position, given only its neighbours."""
        matrices = self._matrices(weights)
        order = self._by_class(sequence, positions)
        result = np.empty(len(positions))
        for batch, (windows, classes, members, runs) in self._examples(
            sequence, positions[order]
        ):
            hidden = _hidden_layer(matrices, windows)[1]
            logits = _tiled_matmul(hidden, matrices.classes)
            class_log_probs = _target_log_probs(logits, classes)
            _member_scores(matrices.members, hidden, runs, logits)
            result[order[batch]] = np.add(
                class_log_probs, _target_log_probs(logits, members), dtype=float
            )
        return result

    def gradient(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative mean of :meth:`log_probabilities`."""
        gradient = np.zeros_like(weights)
        self._add_gradient(
            self._matrices(weights), self._matrices(gradient), sequence, positions
        )
        return gradient

    def _add_gradient(
        self,
        matrices: _Matrices,
        grads: _Matrices,
        sequence: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        positions = positions[self._by_class(sequence, positions)]
        class_weights_t = matrices.classes[:-1].T.copy()
        hidden_weights_t = matrices.hidden[:-1].T.copy()
        member_weights_t = matrices.members[:, :-1].mT
        for _, (windows, classes, members, runs) in self._examples(sequence, positions):
            inputs, hidden = _hidden_layer(matrices, windows)

            logits = _tiled_matmul(hidden, matrices.classes)
            row_scales = _backward(logits, classes, len(positions))
            grads.classes[:] += _tiled_transpose_matmul(hidden * row_scales, logits)
            hidden_grad = _tiled_matmul(logits, class_weights_t)
            hidden_grad *= row_scales

            _member_scores(matrices.members, hidden, runs, logits)
            row_scales = _backward(logits, members, len(positions))
            scaled_hidden = hidden * row_scales
            member_hidden_grad = np.empty_like(hidden_grad)
            for class_id, run in runs:
                weight_grad = grads.members[class_id]
                logit_grad = logits[run]
                weight_grad += _tiled_transpose_matmul(scaled_hidden[run], logit_grad)
                logit_grad.dot(member_weights_t[class_id], out=member_hidden_grad[run])
            member_hidden_grad *= row_scales
            hidden_grad += member_hidden_grad

            hidden_grad *= (1 - np.square(hidden))[:, :-1]
            grads.hidden[:-1] += _tiled_transpose_matmul(inputs, hidden_grad)
            grads.hidden[-1] += _row_sums(hidden_grad.T)
            np.matmul(
                _split_tiles(hidden_grad), hidden_weights_t, out=_split_tiles(inputs)
            )
            _scatter_add(
                grads.embeddings, windows.ravel(), inputs.reshape(windows.size, -1)
            )

    def train(
        self, weights: np.ndarray, batches: Iterable[tuple], learning_rate: float
    ) -> tuple:
        """Run one Adam step per ``(sequence, positions)`` batch.

        Return the updated weights and the number of examples processed.
        """
        weights, num_examples = weights.copy(), 0
        gradient = np.full_like(weights, _SLOPE_OFFSET)
        matrices = self._matrices(weights)
        grads = self._matrices(gradient)
        # Store Adam's moments as decayed sums; the true moments are 0.1 and 0.001 times these.
        state = weights, gradient, np.zeros_like(weights), np.zeros_like(weights)
        chunks = [
            [array[chunk] for array in state]
            for chunk in steps(len(weights), _UPDATE_CHUNK_SIZE)
        ]
        for step, (sequence, positions) in enumerate(batches, 1):
            self._add_gradient(matrices, grads, sequence, positions)
            step_size = (
                learning_rate
                * math.sqrt((1 - 0.999**step) / 0.001)
                * 0.1
                / (1 - 0.9**step)
            )
            for params, grad_buffer, first_moment, second_moment in chunks:
                first_moment *= 0.9
                first_moment += grad_buffer
                second_moment *= 0.999
                second_moment += np.square(grad_buffer, out=grad_buffer)
                np.sqrt(second_moment, out=grad_buffer)
                grad_buffer += 1e-6 / math.sqrt(0.001)
                np.divide(first_moment, grad_buffer, out=grad_buffer)
                grad_buffer *= step_size
                params -= grad_buffer
                grad_buffer.fill(_SLOPE_OFFSET)
            num_examples += len(positions)
        return weights, num_examples
