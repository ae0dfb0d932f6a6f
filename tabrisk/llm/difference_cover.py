"""Task-local difference cover sampling, suffix sorting and prefix hashing.

After Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006). A set of
residues is a difference cover if any two positions map into it under a common shift of less than
one period. Two suffixes can thus be compared by a short prefix and the sampled suffixes after it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabrisk.llm.arrays import hash_rows, segment_ids, concat_ranges

# Perfect difference sets by period: each non-zero residue is the difference of exactly one pair.
COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
    183: (0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175),
}

WORD_BYTES = 8

# Each sort key packs three ranks of up to 21 bits, and two thirds of the symbols are ranked.
MAX_SYMBOLS = 3_000_000

_WINDOW_BATCH_SIZE = 2048


class DifferenceCoverSample(NamedTuple):
    """Positions at ``residues`` modulo ``period``, each keyed by its next ``depth`` bytes."""

    period: int
    residues: tuple[int, ...]
    depth: int

    @classmethod
    def for_repeats_of(cls, length: int) -> DifferenceCoverSample:
        """Return the sparsest sample in which equal ``length``-byte strings always share a key."""
        if length < 2 * WORD_BYTES:
            raise ValueError(f"repeats must be at least {2 * WORD_BYTES} bytes long")
        period = max(period for period in COVERS if period <= length // 2)
        return cls(
            period, COVERS[period], (length - period + 1) // WORD_BYTES * WORD_BYTES
        )

    def positions(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and offset of each sample with at least ``depth`` bytes left."""
        num_periods = np.maximum((lengths - self.depth) // self.period + 1, 0)
        offsets = (
            concat_ranges(0, num_periods)[:, None] * self.period + self.residues
        ).ravel()
        text_ids = segment_ids(num_periods * len(self.residues))
        in_bounds = offsets + self.depth <= lengths[text_ids]
        return text_ids[in_bounds], offsets[in_bounds]


def hash_prefixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Hash the ``depth`` bytes at each start offset by recursively combining triples of words.

    Using hashes instead of ranks keeps keys consistent across tasks without a shuffle per level.
    """
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        level = sliding_window_view(data, depth)[starts[batch]].view(np.uint64).T
        while len(level) > 1:
            padding = np.zeros((-len(level) % 3, level.shape[1]), np.uint64)
            level = np.ascontiguousarray(np.concatenate([level, padding]))
            level = hash_rows([level[0::3], level[1::3], level[2::3]])
        hashes[batch] = level[0]
    return hashes


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of up to ``MAX_SYMBOLS`` positive integers using the DC3 algorithm."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(
            f"cannot sort the suffixes of more than {MAX_SYMBOLS} symbols at once"
        )
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1

    # Sort the triples at positions 1 and 2 modulo 3, recursing to break ties. The last triple of
    # the first half includes sentinel padding, so no match can extend into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = (text[sample] * base + text[sample + 1]) * base + text[sample + 2]
    distinct, triple_ranks = np.unique(triples, return_inverse=True)
    sample = sample[
        (
            np.argsort(triple_ranks)
            if len(distinct) == len(triple_ranks)
            else build_suffix_array(triple_ranks + 1)
        )
    ]
    sample = sample[sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * (len(sample) + 1) + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return (text[starts] * base + text[starts + 1]) * (len(sample) + 1) + rank[
            starts + 2
        ]

    # Merge in the unsampled suffixes. A shift of 1 or 2 puts both compared suffixes in the sample.
    unsampled = np.arange(0, size, 3)
    unsampled = unsampled[np.argsort(one_symbol_key(unsampled))]
    is_mod1 = sample % 3 == 1
    insert_idx = np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(unsampled)
    )
    insert_idx += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(unsampled)
    )
    return np.insert(sample, insert_idx, unsampled)


def find_repeated_windows(
    data: np.ndarray, is_window_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of window starts whose ``length`` bytes also occur at another window start.

    Duplicates are adjacent in the suffix array, so adjacent windows are compared byte for byte.
    """
    order = build_suffix_array(data.astype(np.int64) + 1)
    order = order[is_window_start[order]]
    windows = sliding_window_view(data, length)
    last_words = windows[order, -WORD_BYTES:].view(np.uint64).ravel()
    candidates = np.flatnonzero(last_words[:-1] == last_words[1:])
    is_repeated = np.zeros(len(data), bool)
    for batch_start in range(0, len(candidates), _WINDOW_BATCH_SIZE):
        ranks = candidates[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        ranks = ranks[(windows[order[ranks]] == windows[order[ranks + 1]]).all(axis=1)]
        is_repeated[order[ranks]] = is_repeated[order[ranks + 1]] = True
    return is_repeated
