"""Optimiser and calibration methods shared by the small NumPy models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def minibatches(
    num_examples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield `steps` batches of up to `batch_size` indices, each sampled without replacement."""
    for _ in range(steps):
        yield rng.choice(num_examples, min(batch_size, num_examples), replace=False)


class Adam:
    """Adam with decoupled weight decay and linear learning rate decay to zero over `steps`."""

    def __init__(
        self, weights: Weights, learning_rate: float, steps: int, decay: float = 0.0
    ):
        self.weights = weights
        self.rate = learning_rate
        self.steps = steps
        self.decay = decay
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self.taken = 0

    def step(self, gradients: Weights) -> None:
        """Update the weights in place."""
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            mean = self.means[name] / (1 - 0.9**self.taken)
            rms = np.sqrt(self.squares[name] / (1 - 0.99**self.taken)) + 1e-8
            self.weights[name] -= learning_rate * (
                mean / rms + self.decay * self.weights[name]
            )


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear map from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, bins: list[tuple[float, float, float]]) -> "Isotonic":
        """Fit (score, examples, positives) bins with the pool adjacent violators algorithm."""
        pools: list[np.ndarray] = []
        for score, num_examples, num_positives in sorted(bins):
            pool = np.array([score * num_examples, num_examples, num_positives], float)
            while pools and pools[-1][2] * pool[1] >= pool[2] * pools[-1][1]:
                pool += pools.pop()
            pools.append(pool)
        score_sums, num_examples, num_positives = np.transpose(pools)
        return cls(score_sums / num_examples, num_positives / num_examples)

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


@dataclass(frozen=True)
class Temperature:
    """Temperature scaling with a shared logit scale and a per-class offset, as in Platt scaling."""

    scale: float
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, logits: np.ndarray, labels: np.ndarray, steps: int = 300
    ) -> "Temperature":
        """Maximise the likelihood of held-out examples.

        Label smoothing with one pseudo-example keeps the scale finite on perfectly separable data.
        """
        num_examples, num_classes = logits.shape
        targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
            num_examples + 1
        )
        weights = {"log_scale": np.zeros(1), "offsets": np.zeros(num_classes)}
        optimiser = Adam(weights, 0.02, steps)
        for _ in range(steps):
            scaled = logits * np.exp(weights["log_scale"])
            errors = (softmax(scaled + weights["offsets"]) - targets) / max(
                num_examples, 1
            )
            optimiser.step(
                {"log_scale": (errors * scaled).sum(), "offsets": errors.sum(axis=0)}
            )
        return cls(float(np.exp(weights["log_scale"][0])), weights["offsets"])

    def __call__(self, logits: np.ndarray) -> np.ndarray:
        return softmax(self.scale * logits + self.offsets)
