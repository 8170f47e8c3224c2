"""Vectorized byte-pair merging over many words, using an index of pair occurrences."""

import heapq
import math
from dataclasses import dataclass

import numpy as np

from bankfolio.llm.buffers import lengths_to_offsets

_TOMBSTONE = -1
_POSITIONS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Merges:
    """BPE merge table: the (left, right, merged) ids for each rank, and the ranks sorted by pair.

    `first_uses` maps each rank to the lowest rank that consumes its merged token.
    """

    rules: np.ndarray
    first_uses: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the table from rules in training order; a merge may depend only on earlier ones."""
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        for rank, (left, right, _) in enumerate(rules):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(f"Merge {rank} uses a token that a later merge makes.")
        table = np.array(rules, np.int64).reshape(-1, 3)
        first_use = np.full(table.max(initial=0) + 1, len(table), np.int32)
        np.minimum.at(
            first_use,
            table[:, :2].ravel(),
            np.arange(2 * len(table), dtype=np.int32) // 2,
        )
        pairs = np.append(table[:, 0] << 32 | table[:, 1], np.iinfo(np.int64).max)
        order = np.argsort(pairs).astype(np.int32)
        return cls(table, first_use[table[:, 2]], pairs[order], order)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of mergeable `pairs` and their ranks. Each pair packs two 32-bit ids."""
        indices = self.sorted_pairs.searchsorted(pairs)
        found = self.sorted_pairs[indices] == pairs
        return found, self.sorted_ranks[indices[found]]


class PairIndex:
    """Index of mergeable pair positions over words stored as one doubly linked list of symbols.

    Deletion is lazy: when a merge changes a pair, its stale entry stays and is skipped later.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, merges: Merges):
        # Both ends of every word link to a trailing sentinel position that holds no symbol.
        sentinel = len(symbols)
        self.merges, self.bounds = merges, bounds
        self.symbols = np.append(symbols, np.int32(_TOMBSTONE))
        self.following = np.arange(1, sentinel + 2, dtype=np.int32)
        self.preceding = np.arange(-1, sentinel, dtype=np.int32)
        self.following[bounds - 1] = self.preceding[bounds] = sentinel

        self.active: list[int] = []
        self.positions: dict[int, list[np.ndarray]] = {}
        for start in range(0, sentinel, _POSITIONS_PER_BATCH):
            self._enter(np.arange(start, min(start + _POSITIONS_PER_BATCH, sentinel)))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply the active ranks in ascending order; return the tokens and each word's bounds."""
        while self.active:
            self._apply(self._lowest_ranks())
        is_live = self.symbols != _TOMBSTONE
        return self.symbols[is_live], lengths_to_offsets(is_live)[self.bounds]

    def _lowest_ranks(self) -> list[int]:
        """Pop the lowest active ranks that can be applied as a batch without changing the result.

        Batching is safe as long as no two of their pairs can overlap, and no token they produce can
        form a pair ranked before the last one in the batch.
        """
        ranks = []
        left_ids = set()
        right_ids = set()
        rank_limit = math.inf
        while self.active and (rank := self.active[0]) < rank_limit:
            left, right, _ = self.merges.rules[rank].tolist()
            if left in right_ids or right in left_ids:
                break
            ranks.append(heapq.heappop(self.active))
            left_ids.add(left)
            right_ids.add(right)
            rank_limit = min(rank_limit, self.merges.first_uses.item(rank))
        return ranks

    def _apply(self, ranks: list[int]) -> None:
        symbols = self.symbols
        following = self.following
        preceding = self.preceding
        entries = [
            (rank, chunk) for rank in ranks for chunk in self.positions.pop(rank)
        ]
        chunk_ranks, chunks = zip(*entries)
        positions = np.concatenate(chunks, dtype=np.intp)
        left, right, merged = self.merges.rules[
            np.repeat(chunk_ranks, list(map(len, chunks)))
        ].T
        valid_idx = np.flatnonzero(
            (symbols[positions] == left) & (symbols[following[positions]] == right)
        )
        if not len(valid_idx):
            return
        if (left == right).any():
            valid_idx = valid_idx[np.argsort(positions[valid_idx])]
            valid_idx = valid_idx[self._clear_of_overlaps(positions[valid_idx])]
        positions = positions[valid_idx]
        right_positions = following[positions]
        next_positions = following[right_positions]
        symbols[positions], symbols[right_positions] = merged[valid_idx], _TOMBSTONE
        # A predecessor that was just merged away belongs to a token already in `positions`.
        prev_positions = preceding[positions]
        prev_positions = prev_positions[symbols[prev_positions] != _TOMBSTONE]
        following[positions], preceding[next_positions] = next_positions, positions
        self._enter(np.concatenate([prev_positions, positions]))

    def _clear_of_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted `positions` that can merge without overlapping.

        In a run of identical symbols, every other position is selected, starting from the left.
        """
        indices = np.arange(len(positions))
        overlaps_prev = np.append(
            False, self.following[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_prev, 0, indices))
        return (indices - run_starts) % 2 == 0

    def _enter(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at `positions` by rank."""
        pairs = (
            self.symbols[positions].astype(np.int64) << 32
            | self.symbols[self.following[positions]]
        )
        order = np.argsort(pairs)
        pairs = pairs[order]
        positions = positions[order].astype(np.int32)
        offsets = np.flatnonzero(
            np.concatenate([[True], pairs[1:] != pairs[:-1], [True]])
        )
        found, ranks = self.merges.find(pairs[offsets[:-1]])
        for rank, start, end in np.transpose(
            [ranks, offsets[:-1][found], offsets[1:][found]]
        ).tolist():
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])
