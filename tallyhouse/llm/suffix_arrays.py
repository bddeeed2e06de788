"""Depth-limited suffix arrays and their longest previous factors (Crochemore and Ilie, 2008)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_COMPARE_BATCH_SIZE = 1024


class SuffixArray(NamedTuple):
    """Sorted suffix indices (``order``) and their longest common prefix (LCP) array (``shares``).

    Each LCP value is the number of leading bytes a suffix shares with its predecessor in ``order``.
    """

    order: np.ndarray
    shares: np.ndarray


def build_suffix_array(raw: bytes, starts: np.ndarray, depth: int) -> SuffixArray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. No suffix may be shorter."""
    prefixes = sliding_window_view(np.frombuffer(raw, np.uint8), depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().astype(np.int64)
    lcp = np.zeros(len(order), np.int64)
    for offset in range(1, len(order), _COMPARE_BATCH_SIZE):
        batch = prefixes[order[offset - 1 : offset + _COMPARE_BATCH_SIZE]]
        differs = batch[1:] != batch[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[offset : offset + len(first_diff)] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return SuffixArray(order, lcp)


def longest_previous_factors(suffixes: SuffixArray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix with any lower-indexed suffix.

    The best match is the nearest suffix with a lower index on either side in sorted order.
    """
    order, lcp = suffixes
    prev_lcp = _match_with_previous_smaller(order, lcp)
    next_lcp = _match_with_previous_smaller(order[::-1], np.roll(lcp[::-1], 1))[::-1]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(prev_lcp, next_lcp)
    return factors


def longest_next_factors(suffixes: SuffixArray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix with any higher-indexed suffix."""
    reverse_indexed = suffixes._replace(order=len(suffixes.order) - 1 - suffixes.order)
    return longest_previous_factors(reverse_indexed)[::-1]


def _match_with_previous_smaller(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a lower index.

    Vectorized pointer jumping skips higher-indexed neighbours while tracking the minimum LCP.
    """
    neighbour = np.arange(len(order)) - 1
    match_lengths = lcp.copy()
    active = np.arange(len(order))
    while len(active):
        unresolved = (match_lengths[active] > 0) & (
            order[neighbour[active]] > order[active]
        )
        active = active[unresolved]
        skipped = neighbour[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        neighbour[active] = neighbour[skipped]
    return match_lengths
