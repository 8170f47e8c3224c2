"""A static binary fuse filter (Graf and Lemire, "Binary fuse filters", 2022).

A key maps to three slots in consecutive segments of one array, whose contents XOR to the key's
8-bit fingerprint. The filter uses about nine bits per key, has no false negatives, and has a false
positive rate of 1 in 256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from bankfolio.llm.buffers import GOLDEN_GAMMA, mix64


@dataclass(frozen=True)
class FuseFilter:
    """An approximate membership filter for a fixed set of unsigned 64-bit keys."""

    seed: int
    segment_length: int
    fingerprints: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from `keys` (duplicates allowed), retrying with a new seed on failure."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # The paper's segment length and space overhead for three slots per key.
        segment_length = 1 << min(18, int(math.log(size, 3.33) + 2.25))
        overhead = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
        num_segments = max(3, math.ceil(size * overhead / segment_length))
        for seed in count():
            candidate = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint8)
            )
            if candidate._solve(keys):
                return candidate

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is true if a key may be in the set and false if it is definitely not."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.fingerprints[slots], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hash1 = mix64(mix64(keys) + np.uint64(self.seed))
        hash2 = mix64(hash1 + GOLDEN_GAMMA)
        length = np.uint64(self.segment_length)
        start = hash1 % (np.uint64(len(self.fingerprints)) - 2 * length)
        slots = [
            start,
            (start + length) ^ (hash2 >> 8) % length,
            (start + 2 * length) ^ (hash2 >> 32) % length,
        ]
        return np.stack(slots, axis=1).astype(np.int64), hash2.astype(np.uint8)

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign fingerprints in reverse order."""
        slots, fingerprints = self._locate(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.fingerprints))
        key_index_sums = np.zeros(len(slot_counts), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.arange(len(keys)).repeat(3))
        rounds = []
        singleton_slots = np.flatnonzero(slot_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[peeled].ravel()
            np.subtract.at(slot_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled.repeat(3))
            singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
        if slot_counts.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            slot_xor = np.bitwise_xor.reduce(self.fingerprints[slots[peeled]], axis=1)
            self.fingerprints[assigned_slots] = fingerprints[peeled] ^ slot_xor
        return True
