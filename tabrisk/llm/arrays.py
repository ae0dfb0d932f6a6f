"""NumPy helpers for task-local ragged arrays: hashing, runs, segments and component labels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + _INCREMENT
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row of integer columns. The hash depends on column order."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = segment_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment, returning 0 for empty segments."""
    dtype = np.result_type(values.dtype, np.int64)
    sums = np.zeros(len(lengths), dtype)
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, segment_offsets(lengths)[:-1][nonempty], dtype=dtype
    )
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split items into balanced slices, each within ``max_weight`` excluding its last item."""
    offsets = segment_offsets(weights)
    num_chunks = max(1, -(-int(offsets[-1]) // max_weight))
    starts, _ = find_runs(offsets[:-1] * num_chunks // (offsets[-1] + 1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def downcast_ints(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to a compact dtype to reduce data transfer."""
    max_value = int(values.max(initial=0))
    return values.astype(
        np.min_scalar_type(max_value) if max_value < 1 << 32 else np.int64
    )


def argsort_ints(values: np.ndarray, stable: bool = True) -> np.ndarray:
    """Return the indices that sort non-negative integers. If ``stable``, ties keep input order."""
    max_value = int(values.max(initial=0))
    index_bits = len(values).bit_length()
    if max_value < 1 << 8:
        return np.argsort(values.astype(np.uint8), kind="stable")
    if max_value >> 63 - index_bits:
        return np.argsort(values, stable=stable)
    # Packing indices into the low bits and sorting directly is several times faster than argsort.
    packed = values.astype(np.int64) << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed & (1 << index_bits) - 1


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components connected by edges (union-find), labeling each by its smallest element.

    Initialize ``labels`` with ``np.arange(size)`` so that each element is its own component.
    """
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return labels
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
