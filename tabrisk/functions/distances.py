"""Euclidean distances between two bounded blocks of rows, computed with NumPy inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Approximate upper limit on the number of elements in an intermediate matrix.
_MAX_CHUNK_ELEMENTS = 1 << 21

# Limiting the queries screened per batch keeps a small cell's dot products in the CPU cache.
_QUERY_BATCH_SIZE = 192
_PAIR_BATCH_SIZE = 1024

_STRIPES = 128
_LLOYD_ITERATIONS = 10


def row_chunks(
    num_rows: int, num_cols: int, max_rows: int = _MAX_CHUNK_ELEMENTS
) -> Iterator[slice]:
    """Yield slices of at most ``max_rows`` rows, sized to bound memory for ``num_cols`` columns."""
    chunk_size = min(max(32, _MAX_CHUNK_ELEMENTS // max(num_cols, 1)), max_rows)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return (matrix * matrix).sum(axis=-1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of two matrices, up to rounding error."""
    dot_products = left @ right.T
    return np.maximum(
        squared_norms(left)[:, None] + squared_norms(right) - 2 * dot_products, 0
    )


def pair_distances(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the exact distance for each indexed pair of rows from ``left`` and ``right``."""
    distances = np.empty(len(left_indices))
    for chunk in row_chunks(len(left_indices), left.shape[1], _PAIR_BATCH_SIZE):
        distances[chunk] = np.sqrt(
            squared_norms(left[left_indices[chunk]] - right[right_indices[chunk]])
        )
    return distances


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` for large integer arrays."""
    values = np.sort(values)
    return values[is_run_start(values)]


def groups(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(is_run_start(values[order]))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


def rank_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each sorted value's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * is_run_start(values))


def k_means(points: np.ndarray, parts: int) -> np.ndarray:
    """Fit up to ``parts`` distinct centres using Lloyd's algorithm.

    The centres are initialised from the first distinct points.
    """
    origin = np.median(points, axis=0)
    points = points - origin
    centres = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:parts]]
    for _ in range(_LLOYD_ITERATIONS):
        chunks = row_chunks(len(points), len(centres))
        chunk_labels = [
            squared_distances(points[chunk], centres).argmin(axis=1) for chunk in chunks
        ]
        labels = np.concatenate(chunk_labels)
        centres = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
    return np.unique(centres + origin, axis=0)


def border_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance from each point to each centre's Voronoi cell.

    Bounds allow for rounding error and are 0 or less for a point inside the cell. For a point x
    with nearest centre a, the boundary with centre b is (|x-b|^2 - |x-a|^2) / (2|a-b|) away.
    """
    sq_distances = squared_distances(points, centres)
    labels = sq_distances.argmin(axis=1)
    centre_sq_norms = squared_norms(centres)
    error_scale = (squared_norms(points) + centre_sq_norms[labels])[
        :, None
    ] + centre_sq_norms
    tolerance = 1e-12 * error_scale + 1e-300
    centre_distances = np.sqrt(squared_distances(centres[labels], centres) + tolerance)
    return (sq_distances - sq_distances.min(axis=1)[:, None] - tolerance) / (
        2 * centre_distances
    )


def screening_precision(max_sq_norm: float) -> np.dtype:
    """Return float32, or float64 if dot products of rows with this squared norm could overflow."""
    return np.dtype("f4" if max_sq_norm < 1e30 else "f8")


def screening_threshold(
    sq_radii: np.ndarray, sq_norms: np.ndarray, num_features: int, dtype: np.dtype
) -> np.ndarray:
    """Return the squared radii minus the squared query norms, plus a rounding error margin."""
    float_info = np.finfo(dtype)
    error_factor = 2 * (num_features + 3)
    error_scale = (2 * np.sqrt(sq_norms) + np.sqrt(np.maximum(sq_radii, 0))) ** 2
    threshold = sq_radii + error_factor * (
        error_scale * float(float_info.eps) + float(float_info.tiny)
    )
    return np.minimum(threshold - sq_norms, float(float_info.max) / 2)


def find_candidate_pairs(
    queries: np.ndarray, corpus: np.ndarray, count: int, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query index, corpus index, distance) that include each query's ``count``
    nearest neighbours within its search radius, along with any ties.

    A single-precision matrix product prefilters the block, with a margin for rounding error. Exact
    distances are computed for the few remaining pairs, so duplicates have distance 0 and ties are
    preserved.
    """
    origin = np.median(corpus[:: max(1, len(corpus) // _STRIPES)], axis=0)
    left, right = queries - origin, corpus - origin
    left_sq_norms = squared_norms(left)
    right_sq_norms = squared_norms(right)
    dtype = screening_precision(max(left_sq_norms.max(), right_sq_norms.max()))

    # Assign corpus rows to stripes round-robin and pad the stripes to equal length. With k = count,
    # a query's k-th smallest stripe minimum is an upper bound on its k-th nearest distance, so only
    # stripes within that bound are scanned.
    num_stripes = max(_STRIPES, count)
    padded = np.zeros(
        (corpus.shape[1] + 1, -(-len(corpus) // num_stripes) * num_stripes), dtype
    )
    padded[-1] = np.finfo(dtype).max
    padded[:, : len(corpus)] = np.vstack([-2 * right.T, right_sq_norms])
    left = np.column_stack([left, np.ones(len(left))]).astype(dtype)

    for chunk in row_chunks(len(queries), padded.shape[1], _QUERY_BATCH_SIZE):
        sq_norms = left_sq_norms[chunk]
        # Squared distances minus the query's squared norm.
        approx_distances = (left[chunk] @ padded).reshape(
            len(sq_norms), -1, num_stripes
        )
        stripe_minima = approx_distances.min(axis=1)
        upper_bound = (
            np.partition(stripe_minima, count - 1, axis=1)[:, count - 1] + sq_norms
        )
        threshold = np.minimum(upper_bound, radii[chunk] ** 2)
        threshold = screening_threshold(threshold, sq_norms, corpus.shape[1], dtype)[
            :, None
        ]
        query_indices, stripe_indices = np.nonzero(stripe_minima <= threshold)
        hits, offsets = np.nonzero(
            approx_distances[query_indices, :, stripe_indices]
            <= threshold[query_indices]
        )
        query_indices = query_indices[hits] + chunk.start
        corpus_indices = offsets * num_stripes + stripe_indices[hits]
        yield query_indices, corpus_indices, pair_distances(
            queries, query_indices, corpus, corpus_indices
        )
