"""SentencePiece tokenization as a best-path search over a lattice in the max-plus semiring.

For a unigram model, a piece's weight is its score and the best path is the Viterbi path. For a BPE
model, the weight is 0 if the merge rules allow the piece to follow the previous one, and -inf
otherwise. Exactly one path then has finite weight, and it matches the result of greedy merging.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import sizes_to_offsets, concat_ranges
from tallyhouse.llm.merges import NO_PIECE, PairCompatibilityCache
from tallyhouse.llm.vocabulary import Vocabulary

_CODE_BITS = sys.maxunicode.bit_length()
_PAIR_BITS = 20
# A lone surrogate is a safe separator because it never occurs in a text or piece.
_SEPARATOR_CODE_POINT = 0xD800


class BoundaryState(NamedTuple):
    """A piece that may span a chunk boundary, with its start and end offsets in the chunk."""

    piece: int
    start: int
    end: int


class TransferMatrix(NamedTuple):
    """A chunk's best path weight from each entry state to each exit state, up to a constant."""

    entries: list[BoundaryState]
    exits: list[BoundaryState]
    weights: np.ndarray


class _PrefixPaths(NamedTuple):
    """The best path's weight and last piece for each prefix of each segment, empty prefix first."""

    weights: np.ndarray
    last: np.ndarray
    offsets: np.ndarray


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Lattice:
    """Batched best-path decoder. Create one per task, since it caches piece-pair compatibility."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._edges = pd.Index(
            vocabulary.trie.parents << _CODE_BITS | vocabulary.trie.codes
        )
        self._joined = np.zeros(1 << _PAIR_BITS, np.bool_)
        self._joined[_hash_pairs_to_slots(*vocabulary.trie.neighbours())] = True
        self._neighbours = vocabulary.merge_rules and PairCompatibilityCache(
            vocabulary.merge_rules
        )

    def best_paths(
        self, texts: Sequence[str], prev_pieces: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize normalized texts, given each one's preceding piece. Return ids and text offsets.

        Every path passes through the split points, so the words between them are deduplicated and
        decoded only once.
        """
        codes = to_code_points("".join(texts))
        offsets = sizes_to_offsets([len(text) for text in texts])
        is_split_point = self._breaks(codes)
        is_split_point[offsets] = True
        bounds = np.flatnonzero(is_split_point)
        buffers = [None, pa.py_buffer(bounds * codes.itemsize), pa.py_buffer(codes)]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        first_words = np.searchsorted(bounds, offsets)
        non_empty = np.diff(offsets) > 0
        prev_ids = np.full(len(words), NO_PIECE)
        prev_ids[first_words[:-1][non_empty]] = np.asarray(prev_pieces)[non_empty]

        word_ids = words.dictionary_encode().indices.to_numpy()
        key_ids, unique_keys = pd.factorize(prev_ids << 32 | word_ids)
        unique_rows = np.empty(len(unique_keys), np.int64)
        unique_rows[key_ids] = np.arange(len(key_ids))
        sizes = np.diff(bounds)[unique_rows]
        ids, starts = self._solve(
            codes[concat_ranges(bounds[unique_rows], sizes)],
            sizes,
            prev_ids[unique_rows],
        )
        counts = np.diff(starts)[key_ids]
        return (
            ids[concat_ranges(starts[key_ids], counts)],
            sizes_to_offsets(counts)[first_words],
        )

    def transfer(self, text: str, start: int, end: int) -> TransferMatrix:
        """Compute the transfer matrix for the chunk ``text[start:end]``.

        ``text`` must extend past the chunk by the maximum piece length on each side, except at the
        start or end of the document.
        """
        codes = to_code_points(text)
        # Text between two split points adds the same weight to every path, so it can be skipped.
        splits = np.flatnonzero(self._breaks(codes))
        splits = splits[(splits >= start) & (splits < end)]
        n_skipped = 0
        if len(splits) > 1:
            n_skipped = int(splits[-1] - splits[0] - 1)
            codes = np.concatenate(
                [
                    codes[: splits[0]],
                    [np.uint32(_SEPARATOR_CODE_POINT)],
                    codes[splits[-1] :],
                ]
            )

        table = self._pieces_at(codes, np.array([len(codes)]))
        size = len(codes)
        entries = (
            self._states(table, start) if start else [BoundaryState(NO_PIECE, 0, 0)]
        )
        is_last = end == len(text)
        exits = (
            [BoundaryState(NO_PIECE, size, size)]
            if is_last
            else self._states(table, end - n_skipped)
        )
        entry_pieces, _, entry_ends = np.array(entries).T
        exit_pieces, exit_starts, _ = np.array(exits).T
        # Paths are only needed up to the start of the last exit piece.
        table[np.indices(table.shape).sum(axis=0) >= exit_starts.max()] = NO_PIECE
        paths = self._forward(
            table, entry_ends, exit_starts.max() - entry_ends, entry_pieces
        )
        path_indices = paths.offsets[:-1, None] + exit_starts - entry_ends[:, None]
        weights = paths.weights[path_indices]
        if not is_last:
            exit_weights = self._step_weights(
                paths.last[path_indices].ravel(), np.tile(exit_pieces, len(entries))
            )
            weights += exit_weights.reshape(weights.shape)
        shifted_exits = [
            BoundaryState(piece, begin + n_skipped, stop + n_skipped)
            for piece, begin, stop in exits
        ]
        return TransferMatrix(entries, shifted_exits, weights)

    def _breaks(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of split points: offsets that no piece can possibly span."""
        is_split_point = np.ones(len(codes) + 1, np.bool_)
        is_split_point[1:-1] = ~self._joined[
            _hash_pairs_to_slots(codes[:-1], codes[1:])
        ]
        return is_split_point

    def _pieces_at(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Look up the piece, if any, at each ``[position, length - 1]`` of consecutive segments."""
        vocabulary = self._vocabulary
        table = np.full((len(codes), vocabulary.longest_piece), NO_PIECE, np.int32)
        starts = np.arange(len(codes))
        nodes = np.full(len(codes), -1)
        ends = np.repeat(np.cumsum(sizes), sizes)
        for depth in range(vocabulary.longest_piece):
            nodes = self._edges.get_indexer(nodes << _CODE_BITS | codes[starts + depth])
            table[starts, depth] = np.where(
                nodes < 0, NO_PIECE, vocabulary.trie.pieces[nodes]
            )
            active = np.flatnonzero((nodes >= 0) & (starts + depth + 1 < ends[starts]))
            starts, nodes = starts[active], nodes[active]
            if not len(starts):
                break
        table[table[:, 0] == NO_PIECE, 0] = vocabulary.unknown
        return table

    @staticmethod
    def _states(table: np.ndarray, boundary: int) -> list[BoundaryState]:
        """Return a state for each piece that covers the character before ``boundary``."""
        first = max(boundary - table.shape[1], 0)
        return [
            BoundaryState(
                int(table[first + row, depth]), first + row, first + row + depth + 1
            )
            for row, depth in np.argwhere(table[first:boundary] != NO_PIECE).tolist()
            if first + row + depth + 1 >= boundary
        ]

    def _forward(
        self,
        table: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        prev_pieces: np.ndarray,
    ) -> _PrefixPaths:
        """Run the max-plus forward pass over all table segments at once, one character per step."""
        offsets = sizes_to_offsets(sizes + 1)
        weights = np.full(offsets[-1], -np.inf)
        last_pieces = np.full(offsets[-1], NO_PIECE)
        weights[offsets[:-1]], last_pieces[offsets[:-1]] = 0, prev_pieces
        active = np.arange(len(sizes))
        max_piece_len = table.shape[1]
        for step in range(sizes.max(initial=0)):
            active = active[sizes[active] > step]
            candidates = table.take(starts[active] + step, axis=0).ravel()
            edges = np.flatnonzero(candidates != NO_PIECE)
            rows = edges // max_piece_len
            pieces = candidates[edges]
            sources = (offsets[active] + step)[rows]
            new_weights = weights[sources] + self._step_weights(
                last_pieces[sources], pieces
            )
            targets = sources + (edges - rows * max_piece_len) + 1
            improved = np.flatnonzero(new_weights > weights[targets])
            weights[targets[improved]], last_pieces[targets[improved]] = (
                new_weights[improved],
                pieces[improved],
            )
        return _PrefixPaths(weights, last_pieces, offsets)

    def _solve(
        self, codes: np.ndarray, sizes: np.ndarray, prev_pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass over consecutive words and backtrack to recover their best paths."""
        table = self._pieces_at(codes, sizes)
        _, last_pieces, offsets = self._forward(
            table, sizes_to_offsets(sizes)[:-1], sizes, prev_pieces
        )
        is_piece_end = np.zeros(len(last_pieces), np.bool_)
        starts, cursors = offsets[:-1], offsets[1:] - 1
        while len(cursors):
            is_piece_end[cursors] = True
            cursors = cursors - self._vocabulary.lengths[last_pieces[cursors]]
            starts, cursors = starts[cursors > starts], cursors[cursors > starts]
        ids = last_pieces[is_piece_end].astype(np.int32)
        last_codes = codes[np.delete(is_piece_end, offsets[:-1])]
        ids, counts = self._with_byte_fallback(ids, last_codes)
        return ids, sizes_to_offsets(counts)[sizes_to_offsets(is_piece_end)[offsets]]

    def _with_byte_fallback(
        self, ids: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode unknown characters as byte pieces. Also return the output count per input id."""
        is_unknown = ids == self._vocabulary.unknown
        counts = np.ones(len(ids), np.int64)
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], codes[is_unknown], "right"
        )
        utf8_bytes = np.frombuffer(
            codes[is_unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids, counts)
        ids[np.repeat(is_unknown, counts)] = self._vocabulary.byte_ids[utf8_bytes]
        return ids, counts

    def _step_weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._neighbours is None:
            return self._vocabulary.scores[pieces]
        return np.where(self._neighbours.allowed(prev_pieces, pieces), 0.0, -np.inf)


def _hash_pairs_to_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    pairs = left.astype(np.uint32, copy=False) << 11 ^ right.astype(
        np.uint32, copy=False
    )
    return pairs * np.uint32(0x9E3779B1) >> (32 - _PAIR_BITS)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each chunk boundary on the best path through the transfer matrices.

    The max-plus product is associative, so adjacent matrices are reduced pairwise until one
    remains. As the recursion unwinds, each pair's entry and exit states determine its middle state.
    """
    if len(matrices) == 1:
        return [
            int(i) for i in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [
        (left[:, :, None] + right[None, :, :]).max(axis=1) for left, right in pairs
    ]
    outer_states = find_best_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]
