"""Test BagMinHash signatures and compare near-duplicate clusters with an all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tabrisk.llm.bag_minhash import ShingleBags, compute_signatures
from tabrisk.llm.near_duplicates import NearDuplicateDetector
from tests.llm.brute_force import cluster_near_duplicates, jaccard_similarity
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import to_sorted_rows


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "left, right",
    [
        ({1: 1, 2: 1, 3: 1}, {2: 1, 3: 1, 4: 1}),
        ({1: 3, 2: 7}, {1: 6, 2: 5}),
        ({1: 1000, 2: 1}, {1: 700, 3: 90}),
        (dict.fromkeys(range(500), 2), dict.fromkeys(range(100, 550), 3)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    bags = ShingleBags(
        np.repeat([0, 1], [len(left), len(right)]),
        np.uint64([*left, *right]),
        np.array([*left.values(), *right.values()]),
        np.array([sum(left.values()), sum(right.values())]),
    )
    match_rates = [
        np.equal(*compute_signatures(bags, 256, seed << 20)).mean()
        for seed in range(40)
    ]
    expected = jaccard_similarity(Counter(left), Counter(right))
    assert np.mean(match_rates) == pytest.approx(expected, abs=0.015)


def test_clusters_match_all_pairs_reference(spark, many_slices):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(40)]
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(120)]
    texts += [f"{passage} {generate_text(rng, rng.randint(2, 25))}" for _ in range(50)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    long_text = generate_text(rng, 30_000)
    borderline_words = generate_text(rng, 14).split()
    texts += [
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 100),
        " ".join(borderline_words),
        " ".join(borderline_words[:12]),
    ]
    texts += ["la " * 104, "la " * 90, "la " * 30, "Hello  World", "hello\nworld"]
    texts += [None, "", "", " "]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))

    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, base_text)])
    )
    clusters_df = NearDuplicateDetector(block_shingles=30_000).classes(docs)
    expected = cluster_near_duplicates(rows)
    assert to_sorted_rows(clusters_df) == [
        (doc_id, root, doc_id == root) for doc_id, root in sorted(expected.items())
    ]


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(random.Random(7), 50)
    docs = with_conflicting_columns(
        documents(spark, [(3, text), (1, text), (2, "other"), (4, None)])
    )
    assert to_sorted_rows(NearDuplicateDetector().drop_from(docs)) == to_sorted_rows(
        docs.where("doc_id != 3")
    )


def test_empty_table(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).isEmpty()
