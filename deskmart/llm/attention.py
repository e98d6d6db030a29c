"""Gated attention network for scoring bags of passages.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018): each
passage is encoded, gated attention weights the passages within a bag, and the weighted mean
of the encodings is scored. Passage relevance is learned from bag-level labels alone.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from deskmart.llm.arrays import sizes_to_offsets, owners, concat_ranges

_ENCODING_WIDTH, _GATE_WIDTH = 32, 16
_STEPS, _BAGS_PER_STEP = 2000, 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4


class ForwardPass(NamedTuple):
    """Forward pass outputs. The first four fields are per passage; the last two are per bag."""

    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class GatedAttention:
    """Gated attention model, holding the feature means (`centre`) and learned `weights` keyed by name."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, seed: int = 0) -> "GatedAttention":
        """Initialise a network that scores every bag 0.5."""
        rng = np.random.default_rng(seed)
        gate_shape = _ENCODING_WIDTH, _GATE_WIDTH
        random_init_shapes = {
            "encode": (len(centre), _ENCODING_WIDTH),
            "signal": gate_shape,
            "gate": gate_shape,
            "attend": (_GATE_WIDTH,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in random_init_shapes.items()
        }
        zero_init_sizes = {
            "encode_bias": _ENCODING_WIDTH,
            "score": _ENCODING_WIDTH,
            "score_bias": 1,
        }
        return cls(
            centre,
            weights | {name: np.zeros(size) for name, size in zero_init_sizes.items()},
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> "GatedAttention":
        """Minimise cross-entropy loss with Adam. The passages of bag `i` are at `offsets[i]:offsets[i + 1]`."""
        network = cls.untrained(features.mean(axis=0), seed)
        rng = np.random.default_rng(seed)
        sizes = np.diff(offsets)
        first_moments = dict.fromkeys(network.weights, 0.0)
        second_moments = dict.fromkeys(network.weights, 0.0)
        for step in range(1, _STEPS + 1):
            bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
            batch_features = features[concat_ranges(offsets[bag_ids], sizes[bag_ids])]
            learning_rate = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in network.gradients(
                batch_features, sizes_to_offsets(sizes[bag_ids]), labels[bag_ids]
            ).items():
                gradient = gradient + _WEIGHT_DECAY * network.weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = (
                    0.999 * second_moments[name] + 0.001 * gradient**2
                )
                network.weights[name] -= (
                    learning_rate
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return network

    def apply(self, features: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        """Run a forward pass to score the bags. Each bag must contain at least one passage."""
        weights = self.weights
        bag_starts = offsets[:-1]
        bag_ids = owners(offsets)
        encodings = np.tanh(
            (features - self.centre) @ weights["encode"] + weights["encode_bias"]
        )
        signals = np.tanh(encodings @ weights["signal"])
        gates = _sigmoid(encodings @ weights["gate"])
        attention_logits = (signals * gates) @ weights["attend"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
        scores = _sigmoid(pooled @ weights["score"] + weights["score_bias"])
        return ForwardPass(encodings, signals, gates, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights, bag_ids = self.weights, owners(offsets)
        encodings, signals, gates, attention, pooled, scores = self.apply(
            features, offsets
        )
        grad_logits = (scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, weights["score"])[bag_ids]
        grad_attention_logits = attention * np.sum(
            grad_pooled * (encodings - pooled[bag_ids]), axis=1
        )
        grad_product = np.outer(grad_attention_logits, weights["attend"])
        grad_signal = grad_product * gates * (1 - signals**2)
        grad_gate = grad_product * signals * gates * (1 - gates)
        grad_encoding = (
            attention[:, None] * grad_pooled
            + grad_signal @ weights["signal"].T
            + grad_gate @ weights["gate"].T
        )
        grad_encoding *= 1 - encodings**2
        return {
            "encode": (features - self.centre).T @ grad_encoding,
            "encode_bias": grad_encoding.sum(axis=0),
            "signal": encodings.T @ grad_signal,
            "gate": encodings.T @ grad_gate,
            "attend": (signals * gates).T @ grad_attention_logits,
            "score": pooled.T @ grad_logits,
            "score_bias": grad_logits.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
