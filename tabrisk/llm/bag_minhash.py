"""Task-local computation of word shingle bags (multisets) and their BagMinHash signatures.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Each element has
a rate-1 Poisson process per weight level (1, 2, 3, ...), and each point is assigned to a random
signature slot. A slot keeps the earliest point among the levels covered by the bag's weights, so
the probability that two bags match in a slot is exactly their weighted Jaccard similarity.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabrisk.llm.arrays import (
    hash_rows,
    mix64,
    segment_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from tabrisk.llm.texts import hash_strings, split_words

# The 64-bit FNV prime, used as the base of the polynomial hash over a shingle's word hashes.
_WORD_BASE = np.uint64(0x100000001B3)


class ShingleBags(NamedTuple):
    """Distinct ``element`` hashes and their ``weight`` per ``bag``, plus each bag's total size."""

    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray
    sizes: np.ndarray

    def as_sets(self) -> np.ndarray:
        """Return one hash per occurrence, in bag order, so set overlap equals multiset overlap."""
        return hash_rows(
            [np.repeat(self.element, self.weight), concat_ranges(0, self.weight)]
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Count lowercase word shingles per text. Non-empty texts below ``shingle_size`` yield one."""
    words = split_words(texts)
    padded_lengths = np.maximum(words.per_text, shingle_size)
    text_offsets = segment_offsets(padded_lengths)[:-1]
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))
    padded_hashes = np.zeros(padded_lengths.sum() + shingle_size, np.uint64)
    padded_hashes[concat_ranges(text_offsets, words.per_text)] = word_hashes[
        words.codes
    ]
    rolling_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= _WORD_BASE
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]

    sizes = np.where(words.per_text > 0, padded_lengths - shingle_size + 1, 0)
    shingles = rolling_hashes[concat_ranges(text_offsets, sizes)]
    bag_ids = segment_ids(sizes)
    for start, end in pairwise(segment_offsets(sizes).tolist()):
        shingles[start:end].sort()
    run_starts, weights = find_runs(bag_ids, shingles)
    return ShingleBags(bag_ids[run_starts], shingles[run_starts], weights, sizes)


class _PoissonProcesses(NamedTuple):
    """Poisson processes spanning ``rate`` weight levels each; only the first ``reached`` apply."""

    bag: np.ndarray
    seed: np.ndarray
    rate: np.ndarray
    reached: np.ndarray
    time: np.ndarray


def _init_processes(bags: ShingleBags, seed: int) -> _PoissonProcesses:
    """Create top-level processes for the levels 1, 2, 3-4, 5-8, ... up to each element's weight.

    An element of weight w therefore needs about log2(w) processes rather than w.
    """
    process_counts = np.frexp(bags.weight - 1)[1] + 1
    element_idx = segment_ids(process_counts)
    depth = concat_ranges(0, process_counts)
    level_offset = (1 << depth) >> 1
    seeds = hash_rows([bags.element[element_idx] ^ np.uint64(seed), depth])
    levels_reached = bags.weight[element_idx] - level_offset
    return _PoissonProcesses(
        bags.bag[element_idx],
        seeds,
        np.maximum(level_offset, 1),
        levels_reached,
        np.zeros(len(element_idx)),
    )


def compute_signatures(bags: ShingleBags, num_slots: int, seed: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` hashes per bag. Empty bags get all zeros.

    Each process generates points in time order, in growing batches, and stops once its time passes
    every slot minimum of its bag. In a large bag, nearly every process stops after its first point.
    """
    min_times = np.full(len(bags.sizes) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    active, num_drawn = _init_processes(bags, seed), 0
    while len(active.bag):
        steps = np.arange(num_drawn, num_drawn + 1 + num_drawn // 2, dtype=np.uint64)
        num_drawn += len(steps)
        point_hashes = mix64(steps[:, None] + active.seed)
        intervals = (
            -np.log(((point_hashes >> 11).view(np.int64) + 1) * 2.0**-53) / active.rate
        )
        times = active.time + intervals.cumsum(axis=0)

        # Each low bit selects half of the point's level range, narrowing it to a single level.
        random_bits = mix64(point_hashes)
        within_weight = (
            random_bits.view(np.int64) & (active.rate - 1)
        ) < active.reached
        slot_idx = active.bag * num_slots + (
            (random_bits >> 32) * num_slots >> 32
        ).view(np.int64)
        candidates = np.flatnonzero(within_weight & (times < min_times[slot_idx]))
        slot_idx = slot_idx.ravel()[candidates]
        candidate_times = times.ravel()[candidates]
        np.minimum.at(min_times, slot_idx, candidate_times)
        is_min = min_times[slot_idx] == candidate_times
        signatures[slot_idx[is_min]] = point_hashes.ravel()[candidates[is_min]]

        stop_times = min_times.reshape(-1, num_slots).max(axis=1)
        active_idx = np.flatnonzero(times[-1] < stop_times[active.bag])
        active = _PoissonProcesses(
            *(column[active_idx] for column in active._replace(time=times[-1]))
        )
    return signatures.reshape(-1, num_slots)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per signature and band, hashing in the band index to separate bands."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    band_ids = np.broadcast_to(np.arange(num_bands), bands.shape[:2])
    return hash_rows([band_ids, *np.moveaxis(bands, 2, 0)]).view(np.int64)
