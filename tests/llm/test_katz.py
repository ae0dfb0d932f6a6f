"""Test the Katz backoff model against a brute-force reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache, partial

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabrisk.llm import katz, ngram_tables
from tabrisk.llm.katz import (
    RESERVED_MASS,
    FIXED_POINT_SCALE,
    KatzModel,
    fit_katz,
    good_turing_counts,
)
from tabrisk.llm.ngram_tables import distinct_rows, find_rows
from tabrisk.llm.parcels import Route
from tests.llm.brute_force import tokens_of
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_rows


class ReferenceKatz:
    """Reference Katz model that computes backoff weights by summing probabilities directly."""

    def __init__(self, texts, order: int, min_count: int, unseen_words: int):
        self.order = order
        self.unseen_words = unseen_words
        counts = Counter(
            ngram[-length:]
            for text in texts
            for ngram in self.ngrams(text)
            for length in range(1, order + 1)
        )
        totals = Counter()
        frequencies = Counter((len(ngram), n) for ngram, n in counts.items())
        for ngram, count in counts.items():
            totals[ngram[:-1]] += count
        self.seen = defaultdict(dict)
        for ngram, count in counts.items():
            scaled_counts = good_turing_counts(
                [frequencies[len(ngram), n] for n in range(7)]
            )
            if len(ngram) < 3 or count >= min_count:
                discounted = (
                    scaled_counts[count] / FIXED_POINT_SCALE if count <= 5 else count
                )
                self.seen[ngram[:-1]][ngram[-1]] = discounted / (
                    totals[ngram[:-1]] + RESERVED_MASS
                )
        self.weight = cache(self._weight)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = ["start"] * (self.order - 1) + tokens_of(text)
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def _weight(self, context: tuple) -> float:
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in self.seen[context]
        )
        return (1 - sum(self.seen[context].values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word) -> float:
        if word in self.seen[context]:
            return self.seen[context][word]
        if not context:
            return (1 - sum(self.seen[()].values())) / self.unseen_words
        return self.weight(context) * self.probability(context[1:], word)

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.ngrams(text)
        )


def generate_markov_text(rng: random.Random, count: int) -> str:
    """Generate synthetic text in which each word usually depends on the previous word."""
    word_ids = [1]
    for _ in range(count):
        next_id = word_ids[-1] * 3 % 40 + rng.randrange(2)
        word_ids.append(next_id if rng.random() < 0.7 else int(rng.paretovariate(0.4)))
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids[1:])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    generated = [generate_markov_text(rng, rng.randint(1, 60)) for _ in range(140)]
    training = [
        *generated[:100],
        generated[0],
        None,
        "",
        "É é\x1cx\ty",
        "always this " * 30,
    ]
    return training, [
        *generated[100:],
        "always never",
        generate_markov_text(rng, 20_000),
    ]


KEYS = st.lists(st.tuples(*[st.sampled_from([0, 1, 300, 2**40])] * 3), min_size=1)


@given(KEYS, KEYS)
def test_row_deduplication_and_lookup_support_large_ids(stored_rows, query_rows):
    keys, inverse = distinct_rows(np.array(stored_rows).T)
    table = sorted(set(stored_rows))
    assert (
        list(zip(*keys)) == table and [table[index] for index in inverse] == stored_rows
    )
    expected = [table.index(row) if row in table else -1 for row in query_rows]
    assert find_rows(keys, np.array(query_rows).T).tolist() == expected


def test_good_turing_counts_use_katz_formula_or_fallback():
    cutoff_correction = 4 * 10 / 1000
    turing = {1: 0.4, 2: 1.2, 3: 0.5}
    expected = [
        (turing[count] - count * cutoff_correction) / (1 - cutoff_correction)
        for count in turing
    ]
    actual = [
        scaled / FIXED_POINT_SCALE
        for scaled in good_turing_counts([0, 1000, 200, 80, 10])
    ]
    assert actual == pytest.approx([0, *expected], abs=1e-4)
    assert good_turing_counts([0, 0, 5, 0]) == [
        0,
        FIXED_POINT_SCALE // 2,
        3 * FIXED_POINT_SCALE // 2,
    ]


@pytest.mark.parametrize("order, min_count", [(3, 2), (4, 1)])
def test_scores_match_reference(spark, texts, tmp_path, order, min_count):
    training, held_out = texts
    model_dir = str(tmp_path / "model")
    training_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in training])
    )
    options = {"min_count": min_count, "folder": model_dir, "keys_per_shard": 300}
    fitted = fit_katz(training_df.repartition(3), order, **options)
    model = KatzModel.load(spark, model_dir)
    assert min(model.vocabulary.shards, model.ngrams.shards) > 1

    reference = ReferenceKatz(training, order, min_count, model.estimates.unseen_words)
    for ngram in reference.ngrams(held_out[0]) + reference.ngrams("always this always"):
        known_mass = sum(
            reference.probability(ngram[:-1], word) for word in reference.seen[()]
        )
        unknown_mass = (
            reference.probability(ngram[:-1], "unknown") * reference.unseen_words
        )
        assert known_mass + unknown_mass == pytest.approx(1, abs=1e-9)

    counts = Counter(token for text in training for token in tokens_of(text))
    rows = [*enumerate(training + held_out), (0, training[0]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens_of(text)]
        add_one = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                add_one,
                reference.score(text),
            )
        )
    scored_df = model.score(
        with_conflicting_columns(documents(spark, rows)), keys_per_task=1000
    )
    assert_same_rows(scored_df, expected)
    expected_training = [(None, *row[1:]) for row in expected[: len(training)]]
    assert_same_rows(fitted.score_training_texts(), expected_training)
    *_, add_one, score = expected[-3]
    assert score > 0.85 * add_one


def test_singleton_trigrams_are_not_pruned_by_default(spark, texts):
    training, _ = texts
    model = fit_katz(documents(spark, enumerate(training)))
    unpruned, pruned = (
        ReferenceKatz(training, 3, n, model.estimates.unseen_words) for n in (1, 2)
    )
    expected = [unpruned.score(text) for text in training]
    assert expected != pytest.approx([pruned.score(text) for text in training])
    scored_df = model.score_training_texts(passes=1).select("doc_id", "score")
    assert_same_rows(scored_df, list(enumerate(expected)))


def test_scores_are_independent_of_routing_fan_out_and_pass_count(
    spark, texts, monkeypatch
):
    training, held_out = texts
    for module in (katz, ngram_tables):
        monkeypatch.setattr(module, "Route", partial(Route, fan_out=2))
    docs = documents(spark, enumerate(training)).repartition(4)
    model = fit_katz(docs, keys_per_shard=3000, passes=2)
    assert model.ngrams.shards > 2

    reference = ReferenceKatz(training, 3, 1, model.estimates.unseen_words)
    training_scores_df = model.score_training_texts(passes=3).select("doc_id", "score")
    assert_same_rows(
        training_scores_df, list(enumerate(map(reference.score, training)))
    )
    held_out_scores_df = model.score(documents(spark, enumerate(held_out)), passes=2)
    expected = list(enumerate(map(reference.score, held_out)))
    assert_same_rows(held_out_scores_df.select("doc_id", "score"), expected)
    with pytest.raises(ValueError, match="at least one"):
        model.score_training_texts(passes=0)


def test_unigram_scores_match_reference(spark, texts):
    training, held_out = texts
    model = fit_katz(documents(spark, enumerate(training)), order=1, passes=1)
    reference = ReferenceKatz(training, 1, 1, model.estimates.unseen_words)
    scored_df = model.score(documents(spark, enumerate(held_out)), passes=1)
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        list(enumerate(map(reference.score, held_out))),
    )


def test_empty_tables(spark):
    model = fit_katz(documents(spark, []))
    assert to_sorted_rows(model.score(documents(spark, [(1, "a b")]), passes=1)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, []), passes=1).isEmpty()
    assert model.score_training_texts().isEmpty()
