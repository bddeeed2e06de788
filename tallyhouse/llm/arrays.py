"""NumPy views of Arrow text for vectorized document processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough for a block's temporary arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps the given bytes to 1 and all others to 0."""
    byte_set = set(byte_values)
    return bytes(value in byte_set for value in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
CONTINUATION_BYTES = byte_class(range(0x80, 0xC0))


class Spans(NamedTuple):
    """Ordered byte ranges in a block. The spans of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBlock(NamedTuple):
    """A buffer of newline-terminated UTF-8 texts. Nulls are treated as empty strings."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Concatenate the texts into a single block."""
        parts = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
        return cls(
            b"\n".join([*parts, b""]),
            sizes_to_offsets([len(part) + 1 for part in parts]),
        )

    def lower(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased."""
        return self._replace(raw=self.raw.lower())

    def flags(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), np.bool_)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_class``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.flags(class_table)), self.offsets)
        )

    def words(self, class_table: bytes = NOT_SPACE) -> Spans:
        """Find maximal runs of bytes matching a ``byte_class``, which must exclude newline."""
        boundaries = np.flatnonzero(np.diff(self.flags(class_table), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte position to a text index and a code point offset within that text."""
        rows = np.searchsorted(self.offsets, positions, "right") - 1
        continuations = np.flatnonzero(self.flags(CONTINUATION_BYTES))
        n_continuations = np.searchsorted(
            continuations, [self.offsets[rows], positions]
        )
        return rows, positions - self.offsets[rows] - (
            n_continuations[1] - n_continuations[0]
        )

    def lines(self) -> Spans:
        """Return the span of each line, excluding the trailing newline."""
        ends = np.flatnonzero(np.frombuffer(self.raw, np.uint8) == ord("\n"))
        starts = np.append(0, ends + 1)[:-1]
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``block_bytes`` each, without splitting any text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // block_bytes)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so each holds about ``block_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]
    # Python workers are reused and would otherwise retain their peak memory in later tasks.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, wrapping on 64-bit overflow. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), np.bool_)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and offsets, treating nulls as empty lists."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes)


def sliding_integer_view(raw: bytes, width: int) -> np.ndarray:
    """View each ``width``-byte window as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(raw) + width + 1, f"<u{width}", raw + bytes(2 * width), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine hashes and integers element-wise into order-sensitive 64-bit hashes."""
    return mix64(hashes * _GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def hash_spans(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges of up to 16 bytes are fully vectorized."""
    sizes = ends - starts
    uint64_view = sliding_integer_view(raw, 8)
    hashes = combine(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]), sizes
    )
    medium_idx = np.flatnonzero((sizes > 8) & (sizes <= 16))
    tails = uint64_view[starts[medium_idx] + 8] & _LOW_BYTE_MASKS[sizes[medium_idx] - 8]
    hashes[medium_idx] = combine(hashes[medium_idx], tails)
    long_idx = np.flatnonzero(sizes > 16)
    parts = (
        raw[start:end]
        for start, end in zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    )
    hashes[long_idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(long_idx)
    )
    return hashes


class Shingles(NamedTuple):
    """Word shingles as parallel arrays of hash, first-word index and text index."""

    hashes: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray


def build_shingles(word_hashes: np.ndarray, offsets: np.ndarray, size: int) -> Shingles:
    """Build all shingles of ``size`` words that do not cross a text boundary."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    hashes = np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64)
    for shift in range(size):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes[shift : shift + len(hashes)]
    return Shingles(
        mix64(hashes[starts]),
        starts,
        offsets_to_parent_indices(sizes_to_offsets(counts)),
    )
