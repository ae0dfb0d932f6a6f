"""Nested k-means cells, and the way of a block of points through them inside a task."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

import numpy as np

from tabrisk.functions.distances import (
    border_distances,
    groups,
    k_means,
    row_chunks,
    squared_distances,
)

# Distances from points to centres are worked out about this many at a time.
_DISTANCE_BATCH_SIZE = 1 << 16


class Cells(ABC):
    """For each level, the matrix that cuts each of some cells, by the cell's name.

    The cells that are not cut are numbered in the order of their ``names``, siblings in a run.
    """

    def __init__(self, levels: Sequence[Mapping[int, np.ndarray]] = ()):
        self.levels = list(levels)
        names = np.zeros(1, np.int64)
        for level in levels:
            parts = [
                subcell_names(name, self.parts(cut)) for name, cut in level.items()
            ]
            names = np.concatenate([names[~np.isin(names, list(level))], *parts])
        self.names = np.sort(names)

    @staticmethod
    @abstractmethod
    def cut(sample: np.ndarray, parts: int) -> np.ndarray:
        """The matrix that cuts a cell into about so many parts, given a sample of its points."""

    @staticmethod
    @abstractmethod
    def parts(cut: np.ndarray) -> int:
        """How many subcells a matrix of :meth:`cut` makes."""

    @abstractmethod
    def homes(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's own cell."""

    @abstractmethod
    def regions(self, most: int) -> np.ndarray:
        """Each cell's region, of at ``most`` so many cells."""


class Centres(Cells):
    """For each level, the centres into which it cuts some cells, by the cell's name."""

    cut, parts = staticmethod(k_means), staticmethod(len)

    def nearest(self, points: np.ndarray, probes: int) -> np.ndarray:
        """The numbers of each point's nearest cells, nearest first; -1 where there are fewer."""
        names, distances = np.zeros((len(points), 1), np.int64), np.zeros(
            (len(points), 1)
        )
        for level in self.levels:
            width = names.shape[1]
            # NaN marks an empty place, and is sorted last.
            below = np.zeros((names.size, probes), np.int64)
            apart = np.full(below.shape, np.nan)
            below[:, 0], apart[:, 0] = names.ravel(), distances.ravel()
            for name, at in groups(names.ravel()):
                if name in level:
                    subcells = subcell_names(name, len(level[name]))
                    for part in _chunk_indices(at, len(subcells)):
                        chosen, squares = _find_nearest_centres(
                            points[part // width], level[name], probes
                        )
                        below[part, : chosen.shape[1]] = subcells[chosen]
                        apart[part, : chosen.shape[1]] = squares
            names, distances = (
                own.reshape(-1, width * probes) for own in (below, apart)
            )
            order = distances.argsort(axis=1, kind="stable")[:, :probes]
            names, distances = (
                np.take_along_axis(own, order, 1) for own in (names, distances)
            )
        return np.where(np.isnan(distances), -1, np.searchsorted(self.names, names))

    def homes(self, points: np.ndarray) -> np.ndarray:
        return self.nearest(points, 1)[:, 0]

    def in_reach(
        self, points: np.ndarray, radii: np.ndarray, adding: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's index and the number of a cell that reaches into its radius.

        ``adding`` up the ways to the borders of all levels ranks the cells better, but is no bound.
        """
        rows = np.arange(len(points))
        names = np.zeros(len(points), np.int64)
        for level in self.levels:
            pairs = []
            for name, at in groups(names):
                if name not in level:
                    pairs.append((rows[at], names[at], radii[at]))
                    continue
                origin = np.median(level[name], axis=0)
                subcells = subcell_names(name, len(level[name]))
                for part in _chunk_indices(at, len(subcells)):
                    borders = border_distances(
                        points[rows[part]] - origin, level[name] - origin
                    )
                    row, subcell = np.nonzero(~(borders > radii[part, None]))
                    left = radii[part[row]] - (
                        np.fmax(borders[row, subcell], 0) if adding else 0
                    )
                    pairs.append((rows[part[row]], subcells[subcell], left))
            rows, names, radii = map(np.concatenate, zip(*pairs))
        return rows, np.searchsorted(self.names, names)

    def regions(self, most: int) -> np.ndarray:
        """Each cell's region, of at ``most`` so many siblings that lie close together."""
        regions, count = np.zeros(len(self.names), int), 0
        for name, centres in (cut for level in self.levels for cut in level.items()):
            names = subcell_names(name, len(centres))
            cells = np.searchsorted(self.names, names) % len(self.names)
            uncut = np.flatnonzero(self.names[cells] == names)
            for region in _group_centres(centres, uncut, most):
                regions[cells[region]], count = count, count + 1
        return regions


def _group_centres(centres: np.ndarray, at: np.ndarray, most: int) -> list[np.ndarray]:
    """Cut some centres across their longest axis, until no group has more than ``most``."""
    parts = -(-len(at) // most)
    if parts <= 1:
        return [at] * parts
    offsets = np.nan_to_num(centres[at] - centres[at].mean(axis=0))
    along = np.linalg.svd(offsets, full_matrices=False).U[:, 0]
    sides = np.split(at[along.argsort()], [len(at) * (parts // 2) // parts])
    return [group for side in sides for group in _group_centres(centres, side, most)]


def _chunk_indices(at: np.ndarray, centres: int) -> list[np.ndarray]:
    return [
        at[chunk]
        for chunk in row_chunks(len(at), centres, _DISTANCE_BATCH_SIZE // centres + 1)
    ]


def subcell_names(name: int, count: int) -> np.ndarray:
    """Subcells are named on from a point that the cell's own name scatters widely."""
    return np.array([name], np.int64) * 0x2545F4914F6CDD1D + np.arange(count) + 1


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's ``count`` nearest centres, and their squared distances."""
    origin = np.median(centres, axis=0)
    every = np.arange(len(points))
    squares = squared_distances(points - origin, centres - origin)
    chosen = []
    least = []
    for _ in range(min(count, len(centres))):
        chosen.append(squares.argmin(axis=1))
        least.append(squares[every, chosen[-1]])
        squares[every, chosen[-1]] = np.inf
    return np.column_stack(chosen), np.fmin(np.column_stack(least), np.inf)
