"""Exact top-k inner products of the queries and the vectors inside a task.

After Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product"
(2015). Vectors are visited in buckets of similar length, the longest first. The score that a query
has to reach, over its own length and the bucket's greatest, is a *local cosine threshold*. Above 1
it rules out the bucket. Otherwise it allows two ways of pruning, and the cheaper one is taken:

- by length: only vectors long enough to reach the score, which are the first of the bucket;
- by coordinate: only directions whose coordinates lie near enough to the query's largest ones.

The products of the vectors that are left are then computed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

from tabrisk.llm.arrays import segment_ids, concat_ranges, find_runs
from tabrisk.llm.vectors import row_products

# Bounds are widened by more than the rounding error, so that ties are never pruned.
TOLERANCE = 1e-6

_SMALLEST_BUCKET, _LARGEST_BUCKET = 128, 2048
_MIN_NORM_RATIO = 0.9
_FOCUS_COORDINATES = 3

# Approximate cost of checking a coordinate-pruning candidate, relative to one in a matrix product.
_GATHER_COST = 8

_INT64_INFO = np.iinfo(np.int64)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors:
    """Rows of int64 or float64 ``values``, with their ids, norms and unit vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.values = values
        self.reals = values.astype(np.float64, copy=False)
        self.lengths = np.sqrt(row_products(self.reals, self.reals))
        self.units = self.reals / np.where(self.lengths > 0, self.lengths, 1)[:, None]


class TopKSearch:
    """Tracks each query's top ``k`` vectors among those reaching its minimum score in ``floors``.

    ``choices`` counts how often a query skipped a bucket, or pruned it by length or by coordinate.
    """

    def __init__(self, queries: Vectors, floors: np.ndarray, k: int, exclude_own: bool):
        self.queries = queries
        self.floors = floors.copy()
        self.k = k
        self.exclude_own = exclude_own
        self.best: Hits = *np.zeros((2, 0), np.int64), np.zeros(0, queries.values.dtype)
        self.choices = Counter()
        self._focus = np.argsort(-np.abs(queries.units), axis=1)[:, :_FOCUS_COORDINATES]

    def scan(self, vectors: Vectors) -> None:
        for bucket in _bucket_by_norm(vectors):
            max_scores = self.queries.lengths * bucket.lengths[0]
            fallback = np.where(self.floors > 0, np.inf, -np.inf)
            thresholds = (
                np.divide(self.floors, max_scores, out=fallback, where=max_scores > 0)
                - TOLERANCE
            )
            query_rows = np.flatnonzero(thresholds <= 1)
            thresholds = thresholds[query_rows].clip(min=-1)

            prefix_sizes = np.searchsorted(
                -bucket.lengths, -thresholds * bucket.lengths[0], "right"
            )
            index = _CoordinateIndex(
                bucket,
                self.queries.units[query_rows],
                self._focus[query_rows],
                thresholds,
            )
            use_index = index.candidates * _GATHER_COST < prefix_sizes
            self.choices.update(
                skipped=len(self.floors) - len(query_rows),
                coordinate=use_index.sum(),
                length=(~use_index).sum(),
            )
            if use_index.any():
                query_idx, vector_idx = index.pairs(use_index)
                scores = self._scores(query_rows[query_idx], bucket, vector_idx)
                self._take(query_rows[query_idx], bucket.ids[vector_idx], scores)
            if not use_index.all():
                self._take(
                    *self._in_block(
                        query_rows[~use_index], bucket, prefix_sizes[~use_index].max()
                    )
                )

    def _in_block(self, query_rows: np.ndarray, bucket: Vectors, count: int) -> Hits:
        """Find the given queries' hits among the first ``count`` vectors with one matrix product."""
        scores = self._scores(
            query_rows, bucket, slice(count), lambda left, right: left @ right.T
        )
        is_hit = scores >= self.floors[query_rows, None]
        rows_to_trim = np.flatnonzero(is_hit.sum(axis=1) > 2 * self.k)
        if len(rows_to_trim):
            # Keep the top k + 1, since one of them may be the query itself.
            cutoffs = np.partition(scores[rows_to_trim], -self.k - 1, axis=1)[
                :, [-self.k - 1]
            ]
            is_hit[rows_to_trim] = scores[rows_to_trim] >= cutoffs
        query_idx, vector_idx = np.nonzero(is_hit)
        return (
            query_rows[query_idx],
            bucket.ids[vector_idx],
            scores[query_idx, vector_idx],
        )

    def _scores(
        self,
        query_rows: np.ndarray,
        bucket: Vectors,
        vector_rows: np.ndarray | slice,
        multiply=row_products,
    ) -> np.ndarray:
        """Compute inner products. Integer results are exact and saturate at the int64 limits."""
        queries = self.queries
        max_score = queries.lengths[query_rows].max(initial=0) * bucket.lengths[0]
        if queries.values.dtype.kind == "f" or max_score < 2**52:
            return multiply(queries.reals[query_rows], bucket.reals[vector_rows])
        exact = multiply(
            queries.values[query_rows].astype(object),
            bucket.values[vector_rows].astype(object),
        )
        return exact.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)

    def _take(
        self, query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> None:
        """Merge hits into the running top-k, and raise the minimum score of queries with ``k``."""
        is_valid = score >= self.floors[query_idx]
        if self.exclude_own:
            is_valid &= vec_id != self.queries.ids[query_idx]
        new_hits = (
            query_idx[is_valid],
            vec_id[is_valid],
            score[is_valid].astype(self.best[2].dtype),
        )
        query_idx, vec_id, score = map(np.concatenate, zip(self.best, new_hits))
        order = np.lexsort((~vec_id, score, query_idx))[::-1]
        rank = concat_ranges(0, find_runs(query_idx[order])[1])
        kth = order[rank == self.k - 1]
        order = order[rank < self.k]
        self.floors[query_idx[kth]] = score[kth]
        self.best = query_idx[order], vec_id[order], score[order]


def _bucket_by_norm(vectors: Vectors) -> Iterator[Vectors]:
    """Yield size-bounded buckets in descending norm order, splitting where the norm drops by 10%."""
    order = np.argsort(-vectors.lengths, kind="stable")
    while len(order):
        norms = vectors.lengths[order[:_LARGEST_BUCKET]]
        size = max(
            _SMALLEST_BUCKET, np.count_nonzero(norms >= _MIN_NORM_RATIO * norms[0])
        )
        yield Vectors(vectors.ids[order[:size]], vectors.values[order[:size]])
        order = order[size:]


class _CoordinateIndex:
    """Per-coordinate sorted index of a bucket's unit vectors, with each query's feasible range.

    If a vector is within a given angle of the query, their angles to any axis differ by at most
    that angle. This bounds each coordinate of the unit vector to an interval.
    """

    def __init__(
        self,
        bucket: Vectors,
        unit_queries: np.ndarray,
        focus: np.ndarray,
        local: np.ndarray,
    ):
        self.bucket, self.focus = bucket, focus
        axis_angles = np.arccos(
            np.take_along_axis(unit_queries, focus, axis=1).clip(-1, 1)
        )
        self.low = (
            np.cos(np.minimum(axis_angles + np.arccos(local)[:, None], np.pi))
            - TOLERANCE
        )
        self.high = (
            np.cos(np.maximum(axis_angles - np.arccos(local)[:, None], 0)) + TOLERANCE
        )

        # A non-positive threshold is not a valid bound for the bucket's smaller-norm vectors.
        prunable = np.flatnonzero(local > 0)
        axes, axis_idx = np.unique(focus[prunable, 0], return_inverse=True)
        # Offset each axis into a disjoint range so the concatenated lists stay globally sorted.
        shifted_coords = bucket.units[:, axes].T + 4 * np.arange(len(axes))[:, None]
        self.vectors = np.argsort(shifted_coords, axis=1).ravel()
        sorted_coords = np.sort(shifted_coords, axis=1).ravel()
        self.first = np.zeros(len(local), int)
        self.candidates = np.full(len(local), len(bucket.ids))
        self.first[prunable] = np.searchsorted(
            sorted_coords, self.low[prunable, 0] + 4 * axis_idx
        )
        ends = np.searchsorted(sorted_coords, self.high[prunable, 0] + 4 * axis_idx)
        self.candidates[prunable] = ends - self.first[prunable]

    def pairs(self, query_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each selected query with the vectors whose focus coordinates are all in range."""
        counts = self.candidates * query_mask
        query_idx = segment_ids(counts)
        vector_idx = self.vectors[concat_ranges(self.first, counts)]
        coords = self.bucket.units[vector_idx[:, None], self.focus[query_idx]]
        in_range = (self.low[query_idx] <= coords) & (coords <= self.high[query_idx])
        feasible = in_range.all(axis=1)
        return query_idx[feasible], vector_idx[feasible]
