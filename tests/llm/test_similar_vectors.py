"""Test cover trees and the cosine similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tabrisk.llm.cover_tree import (
    LEVELS,
    CoverTree,
    build_tree_layout,
    chord_distance,
    traverse_dual_tree,
)
from tabrisk.llm.similar_vectors import CosineSimilarityJoin
from tests.llm.brute_force import smallest_reachable
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns
from tests.support import to_sorted_rows


def generate_clustered_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, dim))[rng.integers(12, size=count)]
    noise = rng.choice([0.001, 0.1, 0.4, 2], (count, 1)) * rng.normal(size=(count, dim))
    return (centroids + noise) * rng.lognormal(size=(count, 1))


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def brute_force_clusters(
    ids: np.ndarray, vectors: np.ndarray, threshold: float
) -> list[tuple]:
    adjacency = pairwise_cosine_similarity(vectors, vectors) >= threshold
    roots = smallest_reachable(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist())
    return sorted(
        (node, degree, roots[node], roots[node] == node) for node, degree in degrees
    )


def make_cover_tree(vectors: np.ndarray, threshold: float) -> CoverTree:
    order, first_level = build_tree_layout(vectors, threshold)
    return CoverTree(vectors[order], first_level)


def test_levels_are_nested_with_halving_radii():
    tree = make_cover_tree(generate_clustered_vectors(18, 1500, 6), 0.9)
    for depth, (level, child_level) in enumerate(zip(tree.levels, tree.levels[1:])):
        assert level.radius.max() <= chord_distance(0.9) / 2**depth + 1e-9
        assert set(level.start) < set(child_level.start)
    root_vectors = tree.units[tree.levels[0].start]
    assert np.triu(root_vectors @ root_vectors.T, 1).max() < 0.9
    assert len(tree.levels[LEVELS].start) == 1500


@pytest.mark.parametrize(
    "width, threshold", [(3, 0.99), (6, 0.9), (64, 0.9), (8, -0.2)]
)
def test_traversal_emits_each_similar_pair_once(width, threshold):
    vectors = generate_clustered_vectors(19, 2400, width)
    left = make_cover_tree(vectors[:1300], threshold)
    right = make_cover_tree(vectors[1300:], threshold)
    diff_array = np.zeros((1301, 1101), int)
    for row_start, n_rows, col_start, n_cols in traverse_dual_tree(
        left, right, threshold
    ):
        for i, j in np.ndindex(2, 2):
            corner = row_start + i * n_rows, col_start + j * n_cols
            np.add.at(diff_array, corner, (-1) ** (i + j))
    pair_counts = diff_array.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    assert np.array_equal(
        pair_counts,
        pairwise_cosine_similarity(left.vectors, right.vectors) >= threshold,
    )


def test_clusters_match_brute_force_with_nested_cells(spark):
    vectors = generate_clustered_vectors(20, 500, 8)
    collinear_vectors = vectors[1] * np.arange(1, 151)[:, None]
    vectors = np.concatenate(
        [vectors, np.tile(vectors[0], (300, 1)), collinear_vectors]
    )
    ids = np.random.default_rng(21).permutation(len(vectors)) - 10
    df = with_conflicting_columns(make_embeddings_df(spark, zip(ids.tolist(), vectors)))
    clusters_df = CosineSimilarityJoin(
        cell_points=120, fan_out=6, wave_copies=6
    ).classes(df)
    assert to_sorted_rows(clusters_df) == brute_force_clusters(ids, vectors, 0.9)


def test_pairs_match_brute_force(spark):
    vectors = generate_clustered_vectors(22, 200, 5)
    df = make_embeddings_df(spark, enumerate([*vectors, vectors[3]]))
    actual = to_sorted_rows(
        CosineSimilarityJoin(0.95, cell_points=150, wave_copies=2).pairs(df)
    )
    cosines = np.triu(pairwise_cosine_similarity(vectors, vectors), 1)
    expected = [(a, b, cosines[a, b]) for a, b in np.argwhere(cosines >= 0.95).tolist()]
    assert np.allclose(actual, sorted([*expected, (3, 200, 1)]))


def test_edge_case_vectors_and_inclusive_threshold(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 0.0],
    ]
    rows = [*enumerate([*invalid, [5.0], [4.0, 3.0], [0.0, -1e300], [0.0, -1e-300]])]
    df = make_embeddings_df(spark, [*rows, rows[8], (None, [5.0, 0.0])])
    assert to_sorted_rows(CosineSimilarityJoin(0.8).classes(df)) == [
        *[(vec_id, 0, vec_id, True) for vec_id in range(7)],
        *[(7, 1, 7, True), (8, 1, 7, False), (9, 1, 9, True), (10, 1, 9, False)],
    ]


def test_empty_table(spark):
    assert CosineSimilarityJoin().classes(make_embeddings_df(spark, [])).isEmpty()
