"""Test norm-bucketed top-k inner product search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tabrisk.llm.norm_buckets import TopKSearch, Vectors
from tabrisk.llm.top_k import top_inner_products
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_rows


def brute_force_top_k(
    ids: np.ndarray, vectors: np.ndarray, is_query: np.ndarray, k: int
) -> list:
    hits = []
    for query_id, scores in zip(ids[is_query].tolist(), vectors[is_query] @ vectors.T):
        order = np.lexsort((ids, -scores))
        top_k = order[ids[order] != query_id][:k]
        hits += [
            (query_id, rank, ids[i].item(), scores[i].item())
            for rank, i in enumerate(top_k, 1)
        ]
    return hits


def generate_random_vectors(
    seed: int, count: int, dim: int, sigma: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, dim))
    return (
        vectors
        / np.linalg.norm(vectors, axis=1)[:, None]
        * rng.lognormal(0, sigma, (count, 1))
    )


@pytest.mark.parametrize(
    "width, spread, usual",
    [(3, 0.0, "coordinate"), (64, 0.0, "length"), (8, 1.0, "skipped")],
)
def test_search_is_exact_and_prefers_expected_pruning_strategy(width, spread, usual):
    vectors = np.int64(10**6 * generate_random_vectors(23, 12_000, width, spread))
    ids = np.arange(12_000)
    is_query = ids % 100 == 0
    search = TopKSearch(
        Vectors(ids[is_query], vectors[is_query]), np.full(120, -np.inf), 3, True
    )
    search.scan(Vectors(ids, vectors))
    query_indices, vec_ids, scores = search.best
    expected = [
        (query_id, *hit)
        for query_id, _, *hit in brute_force_top_k(ids, vectors, is_query, 3)
    ]
    assert sorted(zip(ids[is_query][query_indices], vec_ids, scores)) == sorted(
        expected
    )
    assert search.choices.most_common(1)[0][0] == usual


@pytest.mark.parametrize("kind, wave_bands", [("long", 2), ("double", 8)])
def test_multi_band_search_matches_brute_force(spark, kind, wave_bands):
    vectors = generate_random_vectors(24, 900, 6, 0.7)
    if kind == "long":
        vectors = np.int64(
            3 * np.concatenate([vectors[:600], np.tile(vectors[0], (300, 1))])
        )
    ids = np.random.default_rng(25).permutation(900) - 100
    df = with_conflicting_columns(
        make_embeddings_df(spark, zip(ids.tolist(), vectors), kind)
    )
    queries_df = df.where("vec_id % 20 = 0")
    size_options = {"band_vectors": 150, "block_queries": 16, "wave_bands": wave_bands}
    result_df = top_inner_products(queries_df, df, 7, True, **size_options)
    assert_same_rows(result_df, brute_force_top_k(ids, vectors, ids % 20 == 0, 7))


def test_edge_case_vectors_and_products_exceeding_double_precision(spark):
    large_int = 2**31 + 1
    rows = [
        *enumerate(
            [[large_int, 1], [large_int, 2], [-1], [], None, [1, None], [2**40]], 1
        )
    ]
    df = make_embeddings_df(spark, [*rows, rows[1], (None, [9, 9])], "long")
    result_df = top_inner_products(
        df.where("vec_id in (1, 5, 6)"), df, 10, band_vectors=3
    )
    scores = [
        (7, 2**63 - 1),
        (2, large_int**2 + 2),
        (1, large_int**2 + 1),
        (4, 0),
        (3, -large_int),
    ]
    assert to_sorted_rows(result_df) == [
        (1, rank, *hit) for rank, hit in enumerate(scores, 1)
    ]


def test_returns_empty_without_valid_vectors(spark):
    df = make_embeddings_df(spark, [(1, [np.nan]), (2, [-np.inf])])
    assert top_inner_products(make_embeddings_df(spark, [(0, [1.0])]), df, 3).isEmpty()
    assert top_inner_products(df.limit(0), df.limit(0), 3).isEmpty()
