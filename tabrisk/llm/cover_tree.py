"""Task-local cover trees over normalized vectors, with dual-tree traversal.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). The metric is
chord distance between unit vectors, so a cosine threshold maps to a *search radius*. The node
radius halves at each level. A node's points lie within that radius of its centre (covering),
sibling centres are further apart (separation), and centres persist on all lower levels (nesting).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabrisk.llm.arrays import chunk_by_weight, segment_ids, concat_ranges, find_runs
from tabrisk.llm.vectors import row_products

# The top-level radius equals the search radius, since larger nodes could rarely be pruned. Below
# these levels, every point is a leaf node.
LEVELS = 5

# Pad bounds by more than the chord distance rounding error, so they never decide borderline pairs.
TOLERANCE = 1e-6

_CENTRE_BATCH_SIZE = 256
_NODE_PAIR_BATCH_SIZE = 1 << 20


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale non-zero vectors by powers of two to avoid overflow, returning them and their norms."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.sqrt(row_products(vectors, vectors))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors, norms = rescale_vectors(vectors)
    return vectors / norms[:, None]


def build_tree_layout(
    vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's point order and the first level at which each point is a centre.

    In this order, every node is a contiguous range of points starting with its centre.
    """
    unit_vectors = normalize_vectors(vectors)
    order = np.arange(len(vectors))
    first_level = np.full(len(vectors), LEVELS, np.int8)
    first_level[0] = -1
    for level in range(LEVELS):
        min_cosine = 1 - (chord_distance(threshold) / 2**level) ** 2 / 2
        starts, sizes = _get_node_ranges(first_level, level - 1)
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            members = order[start : start + size]
            centres = _build_greedy_net(unit_vectors[members], min_cosine)
            members[:] = members[np.argsort(centres, kind="stable")]
            first_level[start + find_runs(np.sort(centres))[0][1:]] = level
    return order, first_level


def _get_node_ranges(
    first_level: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(first_level <= level)
    return starts, np.diff(starts, append=len(first_level))


def _build_greedy_net(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Assign each point to a centre. Points not covered by an earlier centre become new centres."""
    centres = np.empty(len(unit_vectors), np.int64)
    unassigned = np.arange(len(unit_vectors))
    while len(unassigned):
        coverage = (
            unit_vectors[unassigned[:_CENTRE_BATCH_SIZE]] @ unit_vectors[unassigned].T
            >= min_cosine
        )
        np.fill_diagonal(coverage, True)
        is_unassigned = np.ones(len(unassigned), bool)
        for i, is_covered in enumerate(coverage):
            if is_unassigned[i]:
                members = np.flatnonzero(is_covered & is_unassigned)
                centres[unassigned[members]], is_unassigned[members] = (
                    unassigned[i],
                    False,
                )
        unassigned = unassigned[is_unassigned]
    return centres


class _TreeLevel(NamedTuple):
    """The nodes at one level. ``radius`` is each node's maximum centre-to-point distance."""

    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


class CoverTree:
    """A cover tree over vectors already ordered by :func:`build_tree_layout`."""

    def __init__(self, vectors: np.ndarray, first_level: np.ndarray):
        self.vectors, self.lengths = rescale_vectors(vectors)
        self.units = self.vectors / self.lengths[:, None]
        self.levels = [self._level(first_level, level) for level in range(LEVELS + 1)]

    def _level(self, first_level: np.ndarray, level: int) -> _TreeLevel:
        starts, sizes = _get_node_ranges(first_level, level)
        members = np.flatnonzero(first_level > level)
        distance = np.zeros(len(first_level))
        centres = starts[segment_ids(sizes)[members]]
        distance[members] = chord_distance(
            row_products(self.units[members], self.units[centres])
        )
        child_starts, _ = _get_node_ranges(first_level, level + 1)
        first_child = np.searchsorted(child_starts, starts)
        child_counts = np.diff(first_child, append=len(child_starts))
        return _TreeLevel(
            starts,
            sizes,
            np.maximum.reduceat(distance, starts),
            first_child,
            child_counts,
        )


class MatchedRanges(NamedTuple):
    """Pairs of left and right point ranges in which every cross pair meets the threshold."""

    left_start: np.ndarray
    left_size: np.ndarray
    right_start: np.ndarray
    right_size: np.ndarray


def cosine_similarities(
    left: CoverTree, left_idx: np.ndarray, right: CoverTree, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine similarity as its dot product over the product of its norms."""
    dot_products = row_products(left.vectors[left_idx], right.vectors[right_idx])
    return dot_products / (left.lengths[left_idx] * right.lengths[right_idx])


def traverse_dual_tree(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[MatchedRanges]:
    """Yield ranges covering each left-right pair with cosine >= ``threshold`` exactly once.

    Both trees are traversed together. A node pair is pruned if its lower distance bound exceeds the
    search radius, and emitted in full if its upper distance bound is within that radius.
    """
    top_nodes = np.arange(len(left.levels[0].start)), np.arange(
        len(right.levels[0].start)
    )
    for chunk in chunk_by_weight(
        np.full(len(top_nodes[0]), len(top_nodes[1])), _NODE_PAIR_BATCH_SIZE
    ):
        yield from _descend(
            left, right, threshold, 0, top_nodes[0][chunk], top_nodes[1], True
        )


def _descend(
    left: CoverTree,
    right: CoverTree,
    threshold: float,
    level: int,
    rows: np.ndarray,
    columns: np.ndarray,
    is_candidate: np.ndarray | bool,
) -> Iterator[MatchedRanges]:
    """Recursively match candidate pairs of left (``rows``) and right (``columns``) nodes."""
    left_level = left.levels[level]
    right_level = right.levels[level]
    search_radius = chord_distance(threshold)
    if level == LEVELS:
        dot_products = left.vectors[rows] @ right.vectors[columns].T
        is_match = (
            dot_products / np.outer(left.lengths[rows], right.lengths[columns])
            >= threshold
        )
        if left is right:
            is_match |= rows[:, None] == columns
        row, column = np.nonzero(is_candidate & is_match)
        yield MatchedRanges(
            rows[row], np.ones_like(row), columns[column], np.ones_like(row)
        )
        return

    # Prune most pairs cheaply with one bound per row, based on the largest right node radius.
    cosine = (
        left.units[left_level.start[rows]] @ right.units[right_level.start[columns]].T
    )
    max_distance = (
        search_radius
        + left_level.radius[rows]
        + right_level.radius[columns].max()
        + TOLERANCE
    )
    pair_idx = np.flatnonzero(
        (cosine >= 1 - max_distance[:, None] ** 2 / 2) & is_candidate
    )
    left_nodes = rows[pair_idx // len(columns)]
    right_nodes = columns[pair_idx % len(columns)]
    distance = chord_distance(cosine.ravel()[pair_idx])
    radius_sum = left_level.radius[left_nodes] + right_level.radius[right_nodes]
    is_full_match = distance + radius_sum < search_radius - TOLERANCE
    left_matches = left_nodes[is_full_match]
    right_matches = right_nodes[is_full_match]
    yield MatchedRanges(
        left_level.start[left_matches],
        left_level.size[left_matches],
        right_level.start[right_matches],
        right_level.size[right_matches],
    )

    unresolved = ~is_full_match & (distance - radius_sum <= search_radius + TOLERANCE)
    if unresolved.any():
        for child_batch in _iter_child_pairs(
            left_level, left_nodes[unresolved], right_level, right_nodes[unresolved]
        ):
            yield from _descend(left, right, threshold, level + 1, *child_batch)


def _iter_child_pairs(
    left_level: _TreeLevel,
    left_nodes: np.ndarray,
    right_level: _TreeLevel,
    right_nodes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the children of node pairs in bounded batches of (rows, columns, candidate mask)."""
    left_nodes, left_inverse = np.unique(left_nodes, return_inverse=True)
    right_nodes, right_inverse = np.unique(right_nodes, return_inverse=True)
    is_candidate = np.zeros((len(left_nodes), len(right_nodes)), bool)
    is_candidate[left_inverse, right_inverse] = True
    rows = concat_ranges(
        left_level.first_child[left_nodes], left_level.children[left_nodes]
    )
    row_parent = segment_ids(left_level.children[left_nodes])
    columns = concat_ranges(
        right_level.first_child[right_nodes], right_level.children[right_nodes]
    )
    batch_size = math.ceil(_NODE_PAIR_BATCH_SIZE / len(columns))
    for start in range(0, len(rows), batch_size):
        parent_mask = is_candidate[row_parent[start : start + batch_size]]
        yield rows[start : start + batch_size], columns, np.repeat(
            parent_mask, right_level.children[right_nodes], axis=1
        )
