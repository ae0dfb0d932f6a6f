"""Compute bin-packing patterns and their repeat counts from a histogram of piece sizes.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without
Cross-contamination" (2021). The cost depends only on the window size, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Convergence tolerance, in pieces. Repeat counts are rounded, so smaller gains do not matter.
_MIN_GAIN = 0.01
_STEPS_PER_SIZE = 6


class PackingPattern(NamedTuple):
    """A combination of piece ``sizes`` used for ``repeats`` windows."""

    sizes: tuple[int, ...]
    repeats: int


def plan_windows(histogram: np.ndarray, depth: int = 3) -> list[PackingPattern]:
    """Return patterns that cover exactly ``histogram[size]`` pieces for every size >= 1.

    The histogram's last index is the window capacity. Exact-fit combinations of up to ``depth``
    sizes get repeat counts from non-negative least squares, and the rest is packed greedily.
    """
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    available_sizes = set(np.flatnonzero(histogram).tolist())
    combinations = list(
        iter_exact_fit_combinations(available_sizes, capacity, capacity, depth)
    )
    solution = solve_nnls_repeats(combinations, histogram)
    patterns = []
    for index in sorted(solution, key=solution.get, reverse=True):
        size_counts = Counter(combinations[index])
        repeats = min(
            round(solution[index]),
            *(remaining[size] // count for size, count in size_counts.items()),
        )
        if repeats:
            patterns.append(PackingPattern(combinations[index], int(repeats)))
            np.subtract.at(remaining, list(combinations[index]), repeats)
    return patterns + best_fit_decreasing(remaining)


def iter_exact_fit_combinations(
    sizes: set[int], capacity: int, max_size: int, depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield non-increasing tuples of up to ``depth`` sizes <= ``max_size`` summing to ``capacity``."""
    for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
        if size == capacity and size in sizes:
            yield (size,)
        elif size in sizes:
            for rest in iter_exact_fit_combinations(
                sizes, capacity - size, size, depth - 1
            ):
                yield size, *rest


def solve_nnls_repeats(
    combinations: list[tuple[int, ...]], histogram: np.ndarray
) -> dict[int, float]:
    """Return the positive repeat counts that best fit the histogram, keyed by combination index.

    Uses the Lawson-Hanson active set method. It selects no more combinations than there are sizes,
    so the rounding error is small.
    """
    if not combinations:
        return {}
    depth = max(map(len, combinations))
    members = np.array(
        [sizes + (0,) * (depth - len(sizes)) for sizes in combinations]
    ).T
    active_set = _ActiveSet(members, histogram)
    for _ in range(_STEPS_PER_SIZE * len(histogram)):
        gains = active_set.residual()[members].sum(axis=0)
        if gains.max() < _MIN_GAIN or not active_set.add(gains.argmax()):
            break
        active_set.solve()
    return dict(zip(active_set.chosen.tolist(), active_set.repeats.tolist()))


class _ActiveSet:
    """The active combinations, their repeat counts and the inverse of their Gram matrix.

    ``members`` has one zero-padded column of sizes per combination.
    """

    def __init__(self, members: np.ndarray, histogram: np.ndarray):
        self.members = members
        self.wanted = np.concatenate([[0.0], histogram[1:]])
        self.chosen = np.zeros(0, int)
        self.repeats = np.zeros(0)
        self.inverse = np.zeros((0, 0))

    def residual(self) -> np.ndarray:
        return self.wanted - self._pieces(self.chosen, self.repeats)

    def add(self, index: int) -> bool:
        """Add a combination, or return False if it is linearly dependent on the active set."""
        column = self._pieces([index], [1.0])
        products = self._products(column)
        projected = self.inverse @ products
        schur_complement = column @ column - products @ projected
        if schur_complement < 1e-9:
            return False
        border = np.append(projected, -1)
        self.inverse = np.pad(self.inverse, (0, 1)) + np.outer(
            border / schur_complement, border
        )
        self.chosen, self.repeats = np.append(self.chosen, index), np.append(
            self.repeats, 0
        )
        return True

    def solve(self) -> None:
        """Step to the least-squares solution, dropping combinations whose repeat count hits 0."""
        while ((unconstrained := self.inverse @ self._products(self.wanted)) < 0).any():
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - unconstrained[negative]
            )
            self.repeats += step_sizes.min() * (unconstrained - self.repeats)
            self._drop(negative[step_sizes.argmin()])
        self.repeats = unconstrained

    def _drop(self, position: int) -> None:
        row = self.inverse[position]
        reduced = self.inverse - np.outer(row / row[position], row)
        self.inverse = np.delete(np.delete(reduced, position, 0), position, 1)
        self.chosen = np.delete(self.chosen, position)
        self.repeats = np.delete(self.repeats, position).clip(min=0)

    def _pieces(self, indices, repeats) -> np.ndarray:
        weights = np.tile(repeats, len(self.members))
        piece_counts = np.bincount(
            self.members[:, indices].ravel(), weights, len(self.wanted)
        )
        piece_counts[0] = 0
        return piece_counts

    def _products(self, size_counts: np.ndarray) -> np.ndarray:
        return size_counts[self.members[:, self.chosen]].sum(axis=0)


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack pieces, longest first, into the fullest window that fits, batching identical windows."""
    capacity = len(histogram) - 1
    by_free_space = defaultdict(list)
    for size in range(capacity, 0, -1):
        count = int(histogram[size])
        while count:
            space = next(
                (space for space in range(size, capacity) if by_free_space[space]),
                capacity,
            )
            sizes, num_windows = (
                by_free_space[space].pop()
                if space < capacity
                else PackingPattern((), count)
            )
            per_window = min(space // size, count)
            num_filled = min(num_windows, count // per_window)
            if sizes and num_filled < num_windows:
                by_free_space[space].append(
                    PackingPattern(sizes, num_windows - num_filled)
                )
            by_free_space[space - per_window * size].append(
                PackingPattern(sizes + (size,) * per_window, num_filled)
            )
            count -= per_window * num_filled
    return [
        pattern for space in sorted(by_free_space) for pattern in by_free_space[space]
    ]
