"""Vectorized BPE merging over many words using an inverted index of pair occurrences.

Words are concatenated into a single linked list of symbols. The index maps the rank of each
mergeable pair to all positions where it occurs. Indexed ranks are applied in ascending order, each
to all of its positions at once, and the newly formed pairs are indexed under later ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from spinweave.llm.batches import lengths_to_offsets

# As a symbol, a tombstone left by a merge. As a position, the sentinel slot that ends every word.
_NONE = -1


class MergeRules:
    """BPE merge rules as (left, right, merged) symbol ids, ordered by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        rank_by_symbol = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        for rank, (left, right, _) in enumerate(rules):
            if max(rank_by_symbol.get(left, -1), rank_by_symbol.get(right, -1)) >= rank:
                raise ValueError(f"merge {rank} uses a symbol that a later merge makes")
        self.rules = np.array(rules, np.int32).reshape(-1, 3)
        codes = _pair_codes(self.rules[:, 0], self.rules[:, 1])
        self._ranks = np.argsort(codes).astype(np.int32)
        self._codes = np.append(codes[self._ranks], np.iinfo(np.int64).max)

    def ranks(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        codes = _pair_codes(left, right)
        indices = self._codes.searchsorted(codes)
        has_rule = self._codes[indices] == codes
        return has_rule, self._ranks[indices[has_rule]]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word and return the resulting symbols and word offsets."""
        index = _PairIndex(self, symbols, offsets)
        while index.active_ranks:
            index.apply_lowest_rank()
        keep_mask = index.symbols[:-1] != _NONE
        return index.symbols[:-1][keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _PairIndex:
    def __init__(
        self, merges: MergeRules, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.merges = merges
        self.symbols = np.append(symbols, _NONE).astype(np.int32)
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.previous = positions - 1
        self.following = positions + 1
        self.previous[offsets] = self.following[offsets - 1] = _NONE
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(positions[:-1])

    def apply_lowest_rank(self) -> None:
        rank = heappop(self.active_ranks)
        left, right, merged = self.merges.rules[rank]
        pos = np.concatenate(self.positions.pop(rank))
        # Lazily drop occurrences that an earlier merge invalidated.
        pos = pos[
            (self.symbols[pos] == left) & (self.symbols[self.following[pos]] == right)
        ]
        if not len(pos):
            return
        if left == right:
            pos = self._without_overlaps(np.unique(pos))
        right_pos = self.following[pos]
        next_pos = self.following[right_pos]
        self.symbols[pos], self.symbols[right_pos] = merged, _NONE
        self.following[pos], self.previous[next_pos] = next_pos, pos
        self._enter(np.concatenate([self.previous[pos], pos]))

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Keep every other pair, starting from the left, in each run of identical symbols."""
        indices = np.arange(len(pos))
        continues_run = np.append(False, self.following[pos[:-1]] == pos[1:])
        run_start = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return pos[(indices - run_start) % 2 == 0]

    def _enter(self, pos: np.ndarray) -> None:
        """Index the mergeable pairs starting at the given positions by rank."""
        has_rule, ranks = self.merges.ranks(
            self.symbols[pos], self.symbols[self.following[pos]]
        )
        entries = np.sort(_pair_codes(ranks, pos[has_rule]))
        ranks = entries >> 32
        pos = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(pos)])
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heappush(self.active_ranks, rank)
            self.positions[rank].append(pos[start:end])
