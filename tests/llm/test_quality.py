"""Test the label model and quality classifier, using corrupted prose as low-quality text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from tabrisk.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, fit_quality_classifier
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows

CORRUPTIONS = (
    lambda words: " ".join(f"{word}~~~" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(words[:4] * (len(words) // 4)),
)


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, bool]]:
    rng, labelled = random.Random(seed), []
    for _ in range(count):
        text = generate_text(rng, rng.randint(20, 200), rng.choice([*SYLLABLES]))
        is_good = rng.random() < 0.75
        labelled.append(
            (text if is_good else rng.choice(CORRUPTIONS)(text.split()), is_good)
        )
    return labelled


def reference_posteriors(label_matrix: list[list[int]]) -> list[float]:
    """Compute posteriors by per-text expectation-maximisation, multiplying raw probabilities."""

    def estimate_accuracy(labeller: int, label: int, weights: list[float]) -> float:
        weighted_votes = [
            (votes[labeller], weight)
            for votes, weight in zip(label_matrix, weights)
            if votes[labeller]
        ]
        correct = sum(weight for vote, weight in weighted_votes if vote == label)
        return (correct + 1) / (sum(weight for _, weight in weighted_votes) + 2)

    def compute_joint_probs(label: int, weights: list[float]) -> list[float]:
        prior = (sum(weights) + 1) / (len(label_matrix) + 2)
        accuracies = [
            estimate_accuracy(labeller, label, weights)
            for labeller in range(len(label_matrix[0]))
        ]
        likelihoods = [
            {label: accuracy, -label: 1 - accuracy, ABSTAIN: 1}
            for accuracy in accuracies
        ]
        return [
            prior * math.prod(map(dict.get, likelihoods, votes))
            for votes in label_matrix
        ]

    posteriors = [0.5 ** votes.count(BAD) for votes in label_matrix]
    for _ in range(500):
        joint_probs = zip(
            compute_joint_probs(GOOD, posteriors),
            compute_joint_probs(BAD, [1 - p for p in posteriors]),
        )
        posteriors = [p_good / (p_good + p_bad) for p_good, p_bad in joint_probs]
    return posteriors


def reference_features(text: str) -> Counter:
    """Return relative frequencies of words, word shapes and repetitions, keyed by feature name."""
    words, counts = text.split(), Counter()
    for word in words:
        shape = "".join(
            "A" if char.isupper() else "a" if char.isalpha() else char for char in word
        )
        shape = re.sub(r"([Aa0])\1+", r"\1\1", re.sub(r"\d", "0", shape))
        counts.update([word.lower(), f"shape {shape}"])
    counts["share of stutter"] = sum(
        previous == word for previous, word in pairwise(words)
    )
    for kind, length in (("triples", 3), ("phrases", 8)):
        ngrams = list(zip(*(words[start:] for start in range(length))))
        counts[f"share of repeated_{kind}"] = len(ngrams) - len(set(ngrams))
    frequencies = Counter({name: count / len(words) for name, count in counts.items()})
    line_counts = Counter(text.encode().split(b"\n"))
    duplicate_bytes = sum(
        len(line) * (count - 1) for line, count in line_counts.items()
    )
    frequencies["share of repeated_lines"] = duplicate_bytes / len(text.encode())
    return frequencies


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [text for text, _ in generate_labelled_texts(14, 500)]
    rows = [*enumerate(texts), (None, None), (1, ""), *[(2, texts[2])] * 300]
    docs = with_conflicting_columns(documents(spark, rows))
    return fit_quality_classifier(docs, max_training_texts=400, dimensions=1 << 14)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(15)
    accuracy_on_good, accuracy_on_bad = np.array(
        [[0.95, 0.9, 0.8, 0.97, 0.5], [0.7, 0.9, 0.85, 0.4, 0.5]]
    )
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_posteriors_from_aggregated_votes_match_reference():
    rng = np.random.default_rng(18)
    is_good = rng.random((200, 1)) < 0.6
    is_correct = rng.random((200, 4)) < [0.95, 0.9, 0.8, 0.6]
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(votes) == pytest.approx(
        reference_posteriors(votes.tolist()), abs=1e-6
    )


def test_scores_match_reference_linear_model(spark, classifier):
    texts = [text for text, _ in generate_labelled_texts(19, 40)]
    texts += [
        "one",
        "Über 12 345 times times times",
        "a line\nanother\na line\n\na line",
    ]
    expected = []
    for text in texts:
        hashed_features = Counter()
        for name, frequency in reference_features(text).items():
            hashed_features[
                xxhash.xxh3_64_intdigest(name.encode()) % len(classifier.weights)
            ] += frequency
        terms = [
            classifier.weights[bucket] * math.sqrt(frequency)
            for bucket, frequency in hashed_features.items()
        ]
        expected.append(1 / (1 + math.exp(-classifier.intercept - sum(terms))))
    scored_df = classifier.score(documents(spark, enumerate(texts)))
    assert_same_rows(scored_df.select("doc_id", "score"), list(enumerate(expected)))


def test_classifies_held_out_texts_accurately(spark, classifier):
    labelled = generate_labelled_texts(16, 300)
    docs = documents(spark, enumerate(text for text, _ in labelled))
    assert (
        sum(
            row.kept == labelled[row.doc_id][1]
            for row in classifier.score(docs).collect()
        )
        >= 294
    )
    assert classifier.label_model.good_share == pytest.approx(0.75, abs=0.05)


def test_handles_edge_case_rows(spark, classifier):
    rng = random.Random(17)
    mostly_corrupted = (
        f"{generate_text(rng, 2000)} {' > '.join(generate_text(rng, 20_000).split())}"
    )
    rows = [(1, None), (2, ""), (3, " \n"), (4, mostly_corrupted)]
    rows += [(None, generate_text(rng, 20_000))] * 2
    scored_rows = to_sorted_rows(
        classifier.score(with_conflicting_columns(documents(spark, rows)))
    )
    assert [is_kept for *_, is_kept in scored_rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [score for _, score, _ in scored_rows[2:5]] == [0, 0, 0]


def test_empty_tables_and_score_at_threshold(spark, classifier):
    assert classifier.score(documents(spark, [])).isEmpty()
    empty_model = fit_quality_classifier(documents(spark, []))
    assert to_sorted_rows(empty_model.score(documents(spark, [(1, "word")]))) == [
        (1, 0.5, True)
    ]
