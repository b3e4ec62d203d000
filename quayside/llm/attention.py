"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to bags, not to individual instances. Each instance is encoded, attention turns the
encodings into weights that sum to one over the bag, and their weighted mean is classified.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quayside.llm.ordinal import sigmoid
from quayside.llm.words import lengths_to_offsets, ranges, lengths_to_run_ids

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BATCH_BAGS = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class Bags(NamedTuple):
    """One row of ``features`` per instance, stored contiguously by bag. Bags must be non-empty."""

    features: np.ndarray
    sizes: np.ndarray


class ForwardActivations(NamedTuple):
    encodings: np.ndarray
    content: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> GatedAttention:
        """Initialize a network that predicts 0.5 for every bag."""

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        return cls(
            encoder=init_weights(n_features, ENCODING_SIZE),
            encoder_bias=np.zeros(ENCODING_SIZE, np.float32),
            content=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            gate=init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            attention=init_weights(ATTENTION_SIZE),
            classifier=np.zeros(ENCODING_SIZE, np.float32),
            classifier_bias=np.zeros(1, np.float32),
        )

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, steps: int, seed: int
    ) -> GatedAttention:
        """Minimize cross-entropy with Adam, using random mini-batches of bags and linear learning rate decay."""
        rng = np.random.default_rng(seed)
        offsets = lengths_to_offsets(bags.sizes)
        network = cls.untrained(bags.features.shape[1], rng)
        moments = [np.zeros((2, *weights.shape)) for weights in network]
        for step in range(1, steps + 1 if len(labels) else 0):
            bag_ids = rng.integers(len(labels), size=BATCH_BAGS)
            batch = Bags(
                bags.features[ranges(offsets[bag_ids], bags.sizes[bag_ids])],
                bags.sizes[bag_ids],
            )
            for weights, grad, (exp_avg, exp_avg_sq) in zip(
                network, network.gradients(batch, labels[bag_ids]), moments
            ):
                grad = grad + WEIGHT_DECAY * weights
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                direction = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
                )
                weights -= LEARNING_RATE * (1 - step / (steps + 1)) * direction
        return network

    def forward(self, bags: Bags) -> ForwardActivations:
        offsets = lengths_to_offsets(bags.sizes)[:-1]
        bag_ids = lengths_to_run_ids(bags.sizes)
        encodings = np.maximum(bags.features @ self.encoder + self.encoder_bias, 0)
        content = np.tanh(encodings @ self.content)
        gates = sigmoid(encodings @ self.gate)
        logits = (content * gates) @ self.attention
        attention = np.exp(logits - np.maximum.reduceat(logits, offsets)[bag_ids])
        attention /= np.add.reduceat(attention, offsets)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encodings, offsets)
        scores = sigmoid(
            (pooled @ self.classifier + self.classifier_bias).astype(float)
        )
        return ForwardActivations(encodings, content, gates, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> GatedAttention:
        """Return the gradients of the mean cross-entropy, with the same structure as the network parameters."""
        encodings, content, gates, attention, pooled, scores = self.forward(bags)
        bag_ids = lengths_to_run_ids(bags.sizes)
        errors = ((scores - labels) / len(labels)).astype(pooled.dtype)
        grad_logits = (
            attention
            * errors[bag_ids]
            * ((encodings - pooled[bag_ids]) @ self.classifier)
        )
        grad_gated = np.outer(grad_logits, self.attention)
        grad_content = grad_gated * gates * (1 - content**2)
        grad_gates = grad_gated * content * gates * (1 - gates)
        grad_encodings = np.outer(attention * errors[bag_ids], self.classifier)
        grad_encodings = (
            grad_encodings + grad_content @ self.content.T + grad_gates @ self.gate.T
        ) * (encodings > 0)
        return GatedAttention(
            encoder=bags.features.T @ grad_encodings,
            encoder_bias=grad_encodings.sum(axis=0),
            content=encodings.T @ grad_content,
            gate=encodings.T @ grad_gates,
            attention=grad_logits @ (content * gates),
            classifier=errors @ pooled,
            classifier_bias=errors.sum(keepdims=True),
        )
