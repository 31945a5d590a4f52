"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Only bags have labels. The model embeds every instance, applies learned attention weights within each bag,
and scores the weighted sum. Bags are passed as a single instance matrix plus the row count of each bag.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_EMBEDDING_SIZE, _ATTENTION_SIZE = 24, 12
_INPUT_SCALE = 4.0
_STEPS = 700
_BAGS_PER_STEP = 96
_LEARNING_RATE = 0.01
# L2 regularization strength: a constant term, plus a prior term that shrinks as the number of bags grows.
_PENALTY, _PRIOR = 0.001, 1.0


class Weights(NamedTuple):
    embedding: np.ndarray
    embedding_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPass(NamedTuple):
    """Activations and outputs of a forward pass; ``pooled`` and ``scores`` have one row per bag."""

    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> ForwardPass:
    offsets = np.cumsum(bag_sizes) - bag_sizes
    embedded = np.tanh(instances @ weights.embedding + weights.embedding_bias)
    content = np.tanh(embedded @ weights.content)
    gate = _sigmoid(embedded @ weights.gate)
    logits = (content * gate) @ weights.attention
    attention = np.exp(logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes))
    attention /= np.add.reduceat(attention, offsets).repeat(bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * embedded, offsets)
    return ForwardPass(
        embedded,
        content,
        gate,
        attention,
        pooled,
        _sigmoid(pooled @ weights.output + weights.output_bias),
    )


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    embedded, content, gate, attention, pooled, scores = forward(
        weights, instances, bag_sizes
    )
    errors = (scores - labels) / len(labels)
    instance_errors = errors.repeat(bag_sizes) * attention
    d_logits = instance_errors * (
        (embedded - pooled.repeat(bag_sizes, axis=0)) @ weights.output
    )
    d_gated = np.outer(d_logits, weights.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_embedded = (
        np.outer(instance_errors, weights.output)
        + d_content @ weights.content.T
        + d_gate @ weights.gate.T
    )
    d_embedded *= 1 - embedded**2
    return Weights(
        embedding=instances.T @ d_embedded,
        embedding_bias=d_embedded.sum(axis=0),
        content=embedded.T @ d_content,
        gate=embedded.T @ d_gate,
        attention=d_logits @ (content * gate),
        output=errors @ pooled,
        output_bias=errors.sum(keepdims=True),
    )


def initial_weights(num_features: int, rng: np.random.Generator) -> Weights:
    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return Weights(
        embedding=init_layer(num_features, _EMBEDDING_SIZE),
        embedding_bias=np.zeros(_EMBEDDING_SIZE),
        content=init_layer(_EMBEDDING_SIZE, _ATTENTION_SIZE),
        gate=init_layer(_EMBEDDING_SIZE, _ATTENTION_SIZE),
        attention=init_layer(_ATTENTION_SIZE),
        output=init_layer(_EMBEDDING_SIZE),
        output_bias=np.zeros(1),
    )


@dataclass(frozen=True)
class AttentionModel:
    centre: np.ndarray
    weights: Weights

    def scaled(self, instances: np.ndarray) -> np.ndarray:
        return (instances - self.centre) * _INPUT_SCALE

    def apply(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        return forward(self.weights, self.scaled(instances), bag_sizes)


def fit_attention(bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
    """Train the model with Adam on bags with labels between 0 and 1. Training is deterministic."""
    rng = np.random.default_rng(0)
    centre = np.mean([bag.mean(axis=0, dtype=float) for bag in bags], axis=0)
    model = AttentionModel(centre, initial_weights(len(centre), rng))
    bag_sizes = np.array([len(bag) for bag in bags])
    l2_penalty = _PENALTY + _PRIOR / len(bags)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in model.weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        instances = model.scaled(np.concatenate([bags[i] for i in batch_indices]))
        grads = compute_gradients(
            model.weights, instances, bag_sizes[batch_indices], labels[batch_indices]
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads.embedding[:] += l2_penalty * model.weights.embedding
        grads.output[:] += l2_penalty * model.weights.output
        for weight, grad, m, v in zip(
            model.weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return model
