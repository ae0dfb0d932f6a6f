"""Boxes that are cut along one feature after another, and the way of points through them in a task.

The gaps between a point and a box add up over all the features that were cut. In many dimensions
that rules out far more rows than the single border of a k-means cell does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tabrisk.functions.centres import Cells, subcell_names
from tabrisk.functions.distances import groups, squared_norms

# A cut is chosen on about this many points of its box.
_SAMPLE_ROWS = 128

# Cutting stops at this multiple of the wanted size, which the boxes then have on average.
_MAX_SPLIT_IMBALANCE = 1.4

_LEAF_NODE = (-1, 0, 0, 0, 0)


class BoxSplits(Cells):
    """For each level, the :func:`cuts_of` some cells, by the cell's name."""

    @staticmethod
    def cut(sample: np.ndarray, parts: int) -> np.ndarray:
        return build_kd_tree(sample, _MAX_SPLIT_IMBALANCE * len(sample) / parts)

    @staticmethod
    def parts(cut: np.ndarray) -> int:
        return (len(cut) + 1) // 2

    def homes(self, points: np.ndarray) -> np.ndarray:
        names = np.zeros(len(points), np.int64)
        for level in self.levels:
            for name, at in groups(names):
                if name in level:
                    boxes = assign_to_leaves(level[name], points[at])
                    for subcell, inside in zip(subcell_names(name, len(boxes)), boxes):
                        names[at[inside]] = subcell
        return np.searchsorted(self.names, names)

    def regions(self, most: int) -> np.ndarray:
        return np.arange(len(self.names)) // most


def build_kd_tree(points: np.ndarray, most: float) -> np.ndarray:
    """Cut the points' box until each part holds at ``most`` so many of them, or only copies.

    A box has a row, followed by those of its lower and then its upper part. The row has the axis of
    its cut, -1 if there is none, and where on that axis either part starts and ends.
    """
    cuts = []
    waiting = [(np.arange(len(points)), points.min(axis=0), points.max(axis=0))]
    while waiting:
        at, low, high = waiting.pop()
        sample = at[:: max(1, len(at) // _SAMPLE_ROWS)]
        cut = len(at) > most and (
            _find_best_split(points[sample]) or _find_best_split(points[at])
        )
        if not cut:
            cuts.append(_LEAF_NODE)
            continue
        axis, value = cut
        values = points[at, axis]
        below = high.copy()
        above = low.copy()
        is_lower = values <= value
        below[axis], above[axis] = value, values[~is_lower].min()
        cuts.append((axis, low[axis], value, above[axis], high[axis]))
        waiting += [(at[~is_lower], above, high), (at[is_lower], low, below)]
    return np.array(cuts, float)


def assign_to_leaves(cuts: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
    """The indices of the points that fall to each uncut box."""
    boxes, waiting = [], [np.arange(len(points))]
    for axis, _, below, _, _ in cuts.tolist():
        at = waiting.pop()
        if axis < 0:
            boxes.append(at)
        else:
            is_lower = points[at, int(axis)] <= below
            waiting += [at[~is_lower], at[is_lower]]
    return boxes


def find_points_near_leaves(
    cuts: np.ndarray,
    extremes: tuple[np.ndarray, ...],
    points: np.ndarray,
    radii: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each uncut box, the indices of the points whose radius may reach it.

    ``extremes`` are the least and the greatest values of the points that were cut.
    """
    slack = (
        radii**2 * (1 + 1e-9) + 1e-300 - squared_norms(points - points.clip(*extremes))
    )
    columns = points.T.copy()
    waiting = [(np.arange(len(points)), slack)]
    for axis, low, below, above, high in cuts.tolist():
        at, slack = waiting.pop()
        # Squares that overflow leave NaN, which rules nothing out.
        near = np.flatnonzero(~(slack < 0))
        at = at[near]
        if axis < 0:
            yield at
            continue
        values = columns[int(axis)][at]
        inside = np.minimum(np.maximum(values, low), high)
        slack = slack[near] + (values - inside) ** 2
        nearest = np.maximum(inside, above), np.minimum(inside, below)
        waiting += [(at, slack - (values - own) ** 2) for own in nearest]


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """The axis and the last lower value of the cut that keeps most pairs furthest apart."""
    values = np.sort(points, axis=0)
    below, above = values[:-1], values[1:]
    if not (below < above).any():
        return None
    sums = values.cumsum(axis=0)
    lower = np.arange(1, len(values))[:, None]
    upper = len(values) - lower
    gaps = upper * (lower * above - sums[:-1]) + lower * (
        sums[-1] - sums[:-1] - upper * below
    )
    place, axis = divmod(
        np.where(below < above, np.fmax(gaps, 0), -1).argmax(), values.shape[1]
    )
    return axis, below[place, axis]
