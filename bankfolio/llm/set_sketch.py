"""SetSketch (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

For each register, every element is hashed to an exponentially distributed value, and the minimum is
stored as a truncated logarithm. The sketch of a union is the register-wise maximum. The register
collision probability of two sets is at least their Jaccard similarity, so LSH banding over the
registers finds similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np

from bankfolio.llm.buffers import GOLDEN_GAMMA, mix64

# The paper's parameters for 16-bit registers.
BASE = 1.001
RATE = 20.0
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_GOLDEN_SECTION_STEPS = 20


def sketch(hashes: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Return one row of registers per segment of well-mixed 64-bit `hashes` (zeros if empty)."""
    non_empty = np.flatnonzero(np.diff(offsets))
    low_bits = hashes.astype(np.uint32)
    high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, num_registers + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    minima = np.empty((num_registers, len(non_empty)), np.uint32)
    draws = np.empty_like(low_bits)
    for minimum, multiplier in zip(minima, multipliers):
        np.multiply(low_bits, multiplier, out=draws)
        draws += high_bits
        np.minimum.reduceat(draws, offsets[non_empty], out=minimum)
    # The uniform-to-exponential transform is increasing, so only the minimum needs converting.
    exponential = -np.log1p(-(minima.T + 0.5) / 2**32) / RATE
    sketches = np.zeros((len(offsets) - 1, num_registers), np.uint16)
    sketches[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / math.log(BASE)), 0, _MAX_REGISTER_VALUE
    )
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of each pair of sets."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class Comparison:
    """Counts of larger, smaller and equal registers for pairs of sets with known cardinalities."""

    larger: np.ndarray
    smaller: np.ndarray
    equal: np.ndarray
    left_share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> "Comparison":
        counts = [
            mask.sum(axis=1) for mask in (left > right, left < right, left == right)
        ]
        return cls(*counts, left_sizes / (left_sizes + right_sizes))

    @property
    def ceiling(self) -> np.ndarray:
        """The upper bound on Jaccard similarity given the set sizes."""
        smaller_share = np.minimum(self.left_share, 1 - self.left_share)
        return smaller_share / (1 - smaller_share)

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        """Return the trinomial log-likelihood of the counts, from the paper's joint estimator."""

        def prob_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            exclusive_share = np.clip(share - other_share * similarity, 1e-12, None)
            return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / math.log(BASE)

        left, right = self.left_share, 1 - self.left_share
        p_larger = prob_greater(left, right)
        p_smaller = prob_greater(right, left)
        return (
            self.larger * np.log(p_larger)
            + self.smaller * np.log(p_smaller)
            + self.equal * np.log(np.clip(1 - p_larger - p_smaller, 1e-12, None))
        )

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood Jaccard similarity using golden-section search."""
        low = np.zeros(len(self.equal))
        high = self.ceiling
        for _ in range(_GOLDEN_SECTION_STEPS):
            step = (high - low) * (3 - math.sqrt(5)) / 2
            increasing = self.log_likelihood(low + step) < self.log_likelihood(
                high - step
            )
            low = np.where(increasing, low + step, low)
            high = np.where(increasing, high, high - step)
        return (low + high) / 2

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Check whether each similarity could be at least `threshold`, by a likelihood-ratio test.

        The Chernoff bound limits rejections of such pairs to approximately `false_negative_rate`.
        """
        estimate = self.estimate()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.maximum(estimate, threshold)
        )
        return (self.ceiling >= threshold - 1e-9) & (
            log_ratio <= -math.log(false_negative_rate)
        )
