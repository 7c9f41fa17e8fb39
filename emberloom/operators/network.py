"""A neural network with one sigmoid hidden layer and one sigmoid output per class.

Targets are 1-based. The cost is the mean over rows of the summed binary cross-entropies, plus an L2
penalty of ``lam / 2m`` times the squared weights, excluding biases. MLlib's multilayer perceptron
has softmax outputs and no regularization, so it is a different model.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberloom.functions.matrices import (
    affine,
    affine_gradient,
    log_loss,
    logistic,
    one_hot,
    small_product,
    to_matrix,
    without_bias,
)
from emberloom.functions.symmetric import inverse
from emberloom.operators.batches import map_features
from emberloom.operators.blocks import labelled_blocks
from emberloom.operators.logistic import best_class, input_whitener
from emberloom.operators.minimize import quasi_newton
from emberloom.operators.summaries import summarize
from emberloom.sources.parameters import load_matrices

INITIAL_WEIGHT_RANGE = 0.12


class Network(NamedTuple):
    """Hidden and output weight matrices, with one row per unit and the bias in column 0."""

    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def load(cls, parameters: DataFrame, num_features: int, num_classes: int) -> Self:
        """Load stored weights and validate their shapes against the feature and class counts."""
        shapes = {"hidden": (None, num_features + 1), "output": (num_classes, None)}
        hidden, output = load_matrices(parameters, shapes)
        if output.shape[1] != len(hidden) + 1:
            raise ValueError(
                f"The output layer does not fit {len(hidden)} hidden units."
            )
        return cls(hidden, output)

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([self.hidden.ravel(), self.output.ravel()])

    def shaped(self, weights: np.ndarray) -> Self:
        """Build a network of the same shape from a flat weight vector."""
        hidden, output = np.split(weights, [self.hidden.size])
        return type(self)(
            hidden.reshape(self.hidden.shape), output.reshape(self.output.shape)
        )

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Run a forward pass and return the output activations for each input row."""
        return logistic(affine(logistic(affine(inputs, self.hidden)), self.output))

    def penalty(self, lam: float) -> tuple[float, np.ndarray]:
        """Return the L2 penalty and its gradient, not yet divided by the row count."""
        weights = type(self)(*map(without_bias, self)).flat()
        return lam * np.square(weights).sum() / 2, lam * weights

    def loss(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the summed loss of a batch and its gradient, computed by backpropagation."""
        one_hot_targets = one_hot(targets, len(self.output))
        activations = logistic(affine(inputs, self.hidden))
        logits = affine(activations, self.output)
        output_errors = logistic(logits) - one_hot_targets
        hidden_errors = (
            output_errors @ self.output[:, 1:] * activations * (1 - activations)
        )
        gradients = affine_gradient(inputs, hidden_errors), affine_gradient(
            activations, output_errors
        )
        return log_loss(logits, one_hot_targets), type(self)(*gradients).flat()


class NetworkLoss(NamedTuple):
    """A network's summed loss over a table, used to derive cost and gradient for any ``lam``."""

    network: Network
    examples: int
    summed_loss: float
    summed_gradient: np.ndarray

    def cost(self, lam: float) -> float:
        """Return the regularized cost."""
        return (self.summed_loss + self.network.penalty(lam)[0]) / self.examples

    def gradient(self, lam: float) -> Network:
        """Return the gradient of :meth:`cost` with respect to the weights."""
        total_gradient = self.summed_gradient + self.network.penalty(lam)[1]
        return self.network.shaped(total_gradient / self.examples)


def network_predict(
    df: DataFrame, network: Network, input_scale: float = 1.0
) -> DataFrame:
    """Replace ``features`` with all ``outputs``, the ``prediction`` and its ``activation``."""

    def predict(inputs: np.ndarray) -> tuple:
        outputs = network.outputs(inputs)
        return outputs, *best_class(outputs)

    schema = "outputs array<double>, prediction int, activation double"
    return map_features(df, predict, schema, input_scale)


def network_loss(
    df: DataFrame, network: Network, input_scale: float = 1.0
) -> NetworkLoss | None:
    """Compute the loss over ``(features, target)`` rows in one pass; return ``None`` if empty."""

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        loss, gradient = network.loss(
            to_matrix(batch["features"]) / input_scale, batch["target"].to_numpy()
        )
        return np.concatenate([[len(batch), loss], gradient])

    sums = summarize(
        df.select("features", "target"), summarize_batch, network.flat().size
    ).get(None)
    return (
        None if sums is None else NetworkLoss(network, int(sums[0]), sums[1], sums[2:])
    )


def network_fit(
    df: DataFrame,
    num_features: int,
    num_classes: int,
    hidden_units: int = 25,
    lam: float = 1.0,
    max_iter: int = 400,
    input_scale: float = 1.0,
    seed: int = 0,
) -> tuple[Network, list[float]]:
    """Train from small random weights and return the network and the cost after each iteration.

    Training runs for ``max_iter`` iterations unless it reaches a minimum earlier.
    """
    shapes = (hidden_units, num_features + 1), (num_classes, hidden_units + 1)
    rng = np.random.default_rng(seed)
    initial = Network(
        *(rng.uniform(-1, 1, shape) * INITIAL_WEIGHT_RANGE for shape in shapes)
    )
    # Hidden activations are centered near 0.5, which couples the output weights to their bias.
    activation_means = np.array([1.0] + [0.5] * hidden_units)
    activation_cov = np.diag(without_bias(np.ones(hidden_units + 1)))
    output_whitener = inverse(
        np.outer(activation_means, activation_means) + activation_cov
    )
    with labelled_blocks(df) as blocks:
        if not blocks.rows:
            return initial, []
        whitener = input_whitener(blocks, num_features, input_scale)

        def objective(weights: np.ndarray) -> tuple:
            network = initial.shaped(weights)
            return blocks.mean(
                lambda features, targets: network.loss(features / input_scale, targets),
                *network.penalty(lam),
            )

        def precondition(gradient: np.ndarray) -> np.ndarray:
            whitened = map(
                small_product, initial.shaped(gradient), (whitener, output_whitener)
            )
            return Network(*whitened).flat()

        weights, costs = quasi_newton(objective, initial.flat(), precondition, max_iter)
    return initial.shaped(weights), costs
