"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, 2018), trained on bag-level labels."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from formwide.llm.words import counts_to_offsets, unfold

ENCODING_WIDTH = 32
ATTENTION_WIDTH = 16

STEPS = 800
BATCH_BAGS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4

# Lower bound on the standard deviation, so standardization does not over-amplify near-constant features.
_MIN_STD = 0.05


class Bags(NamedTuple):
    """Instance ``features``, one row per instance, stored contiguously by bag. Every bag has at least one instance."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        """Return the bags at the given indices."""
        bag_indices, positions = unfold(self.sizes[indices])
        return Bags(
            self.features[
                counts_to_offsets(self.sizes)[indices][bag_indices] + positions
            ],
            self.sizes[indices],
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-instance values within each bag."""
        return ufunc.reduceat(values, counts_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each bag's value for all of its instances."""
        return np.repeat(values, self.sizes, axis=0)


class Activations(NamedTuple):
    """Forward pass activations. ``pooled`` and ``scores`` have one row per bag; the rest have one per instance."""

    inputs: np.ndarray
    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Bag classifier that encodes each instance, applies attention pooling and outputs a score from 0 to 1."""

    center: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, seed: int = 0) -> AttentionModel:
        """Train with Adam to minimize cross-entropy loss. Deterministic for the same bags, labels and seed."""
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (bags.features.shape[1] + 1, ENCODING_WIDTH),
            "content": (ENCODING_WIDTH, ATTENTION_WIDTH),
            "gate": (ENCODING_WIDTH, ATTENTION_WIDTH),
            "attention": (ATTENTION_WIDTH,),
            "output": (ENCODING_WIDTH,),
        }
        weights = {
            name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
            for name, shape in shapes.items()
        }
        model = cls(
            bags.features.mean(axis=0),
            np.maximum(bags.features.std(axis=0), _MIN_STD),
            weights,
        )
        first_moments = dict.fromkeys(shapes, 0.0)
        second_moments = dict.fromkeys(shapes, 0.0)
        for step in range(1, STEPS + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_BAGS)
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, grad in model.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                grad = grad + WEIGHT_DECAY * weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
                weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def evaluate(self, bags: Bags) -> Activations:
        """Run the forward pass and return all activations."""
        inputs = np.column_stack(
            [(bags.features - self.center) / self.spread, np.ones(len(bags.features))]
        )
        encodings = np.tanh(inputs @ self.weights["encoder"])
        contents = np.tanh(encodings @ self.weights["content"])
        gates = _sigmoid(encodings @ self.weights["gate"])
        logits = (contents * gates) @ self.weights["attention"]
        exp_logits = np.exp(logits - bags.spread(bags.reduce(np.maximum, logits)))
        attention = exp_logits / bags.spread(bags.reduce(np.add, exp_logits))
        pooled = bags.reduce(np.add, attention[:, None] * encodings)
        scores = _sigmoid(pooled @ self.weights["output"])
        return Activations(
            inputs, encodings, contents, gates, attention, pooled, scores
        )

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        inputs, encodings, contents, gates, attention, pooled, scores = self.evaluate(
            bags
        )
        errors = (scores - labels) / len(labels)
        grad_pooled = bags.spread(np.outer(errors, self.weights["output"]))
        grad_logits = attention * (grad_pooled * (encodings - bags.spread(pooled))).sum(
            axis=1
        )
        grad_product = np.outer(grad_logits, self.weights["attention"])
        grad_contents = grad_product * gates * (1 - contents**2)
        grad_gates = grad_product * contents * gates * (1 - gates)
        grad_encodings = attention[:, None] * grad_pooled
        grad_encodings += (
            grad_contents @ self.weights["content"].T
            + grad_gates @ self.weights["gate"].T
        )
        return {
            "encoder": inputs.T @ (grad_encodings * (1 - encodings**2)),
            "content": encodings.T @ grad_contents,
            "gate": encodings.T @ grad_gates,
            "attention": (contents * gates).T @ grad_logits,
            "output": pooled.T @ errors,
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
