"""Compatibility checks for adjacent pieces of a BPE vocabulary.

Greedy merging produces a sequence of pieces if and only if it reproduces each adjacent pair from
the pair's concatenated text (cf. Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
A pair is reproduced unless a merge across its boundary has the highest priority at some step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets

# Sentinel id used before the first piece of a text and after the last.
NO_PIECE = -1

_CACHE_BITS = 20
# Odd multiplier for hashing pairs to cache slots.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class MergeRules(NamedTuple):
    """The sorted mergeable id ``pairs``, their ``priorities``, and each piece's merge history.

    The history of piece ``i`` starts at ``first_stage[i]``. Each stage stores the ids of its
    ``leftmost`` and ``rightmost`` symbols and the priority of its ``next_merge``, which is -inf in
    the final stage. A piece is ``reachable`` only if greedy merging can produce it. Arrays indexed
    by id have a trailing entry for ``NO_PIECE``.
    """

    pairs: np.ndarray
    priorities: np.ndarray
    first_stage: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    next_merge: np.ndarray
    reachable: np.ndarray

    @classmethod
    def of(cls, ids: dict[str, int], scores: np.ndarray) -> MergeRules:
        """Build the rules for the mergeable pieces in ``ids``. Higher scores merge first."""
        if not ids.keys() >= set("".join(ids)):
            raise ValueError("every character of a piece must be a piece itself")
        priority_by_piece = {piece: float(scores[i]) for piece, i in ids.items()}
        splits = ((p[:pos], p[pos:]) for p in ids for pos in range(1, len(p)))
        merges = sorted(
            (ids[a] << 32 | ids[b], priority_by_piece[a + b])
            for a, b in splits
            if a in ids and b in ids
        )
        pairs, priorities = zip(*merges, (np.iinfo(np.int64).max, -np.inf))

        histories = [[(NO_PIECE, NO_PIECE, -np.inf)]] * (len(scores) + 1)
        for piece, i in ids.items():
            histories[i] = [
                (ids[a], ids[b], priority)
                for a, b, priority in _iter_merge_stages(piece, priority_by_piece)
            ]
        reachable = [
            stages[-1][0] in (i, NO_PIECE) for i, stages in enumerate(histories)
        ]
        first_stage = sizes_to_offsets([len(stages) for stages in histories])[:-1]
        stages = zip(*(stage for history in histories for stage in history))
        return cls(*map(np.array, (pairs, priorities, first_stage, *stages, reachable)))

    def survive(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check if greedy merging reproduces each pair by replaying all merge histories at once."""
        is_compatible = self.reachable[left] & self.reachable[right]
        rows = np.arange(len(left))
        left_stage = self.first_stage[left]
        right_stage = self.first_stage[right]
        while len(rows):
            boundary_pairs = (
                self.rightmost[left_stage] << 32 | self.leftmost[right_stage]
            )
            indices = np.searchsorted(self.pairs, boundary_pairs)
            cross_score = np.where(
                self.pairs[indices] == boundary_pairs, self.priorities[indices], -np.inf
            )
            left_score = self.next_merge[left_stage]
            right_score = self.next_merge[right_stage]
            # Break priority ties in favour of the leftmost merge.
            crosses_boundary = (cross_score > left_score) & (cross_score >= right_score)
            is_compatible[rows[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left_stage = left_stage + (left_score >= right_score)
            right_stage = right_stage + (left_score < right_score)
            rows = rows[active]
            left_stage = left_stage[active]
            right_stage = right_stage[active]
        return is_compatible


class PairCompatibilityCache:
    """A fixed-size, direct-mapped cache of recent ``MergeRules.survive`` results."""

    def __init__(self, rules: MergeRules) -> None:
        self._rules = rules
        self._answers = np.full(1 << _CACHE_BITS, np.iinfo(np.int64).min)

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece may follow the corresponding ``left`` piece."""
        pairs = left << 32 | right
        slots = (pairs * _HASH_MULTIPLIER >> 64 - _CACHE_BITS) & (
            len(self._answers) - 1
        )
        # Each cache entry packs the pair into the high bits and the result into the lowest bit.
        entries = self._answers[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = pairs[misses] << 1 | self._rules.survive(
                left[misses], right[misses]
            )
            self._answers[slots[misses]] = entries[misses]
        return (entries & 1).astype(np.bool_)


def _iter_merge_stages(
    piece: str, priority_by_piece: dict[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Yield the first symbol, last symbol and highest priority at each greedy merge of a piece."""
    symbols = list(piece)
    while True:
        priorities = [
            priority_by_piece.get(left + right, -np.inf)
            for left, right in pairwise(symbols)
        ]
        max_priority = max(priorities, default=-np.inf)
        yield symbols[0], symbols[-1], max_priority
        if max_priority == -np.inf:
            return
        index = priorities.index(max_priority)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
