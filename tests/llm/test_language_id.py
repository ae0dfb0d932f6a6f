"""Test language identification on held-out texts and edge cases."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tabrisk.llm import language_id
from tabrisk.llm.language_id import fit_language_identifier
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(10)
    rows = [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "fi"] * 8)
    ]
    edge_cases = [
        (50, None, "de"),
        (51, generate_text(rng, 500), None),
        (None, "kkassalle " * 9, "en"),
        rows[0],
    ]
    return with_conflicting_columns(documents(spark, rows + edge_cases))


@pytest.fixture(scope="module")
def identifier(training):
    return fit_language_identifier(training)


def test_short_held_out_texts_are_identified(spark, identifier):
    rng = random.Random(11)
    labels = [*SYLLABLES] * 100
    docs = documents(
        spark,
        [(n, generate_text(rng, 3, lang), "wrong") for n, lang in enumerate(labels)],
    )
    predictions = identifier.identify(docs).collect()
    assert sum(row.lang_pred == labels[row.doc_id] for row in predictions) >= 297
    assert all(0 <= row.score <= 1 for row in predictions)


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(
    spark, identifier
):
    texts = ["KKASSALLE", "kkassallekkassalle", "qqßqq"]
    predictions = to_sorted_rows(
        identifier.identify(documents(spark, enumerate(texts)))
    )
    assert [lang for _, lang, _ in predictions] == ["en", "fi", "de"]


def test_handles_edge_case_texts(spark, identifier):
    rng = random.Random(12)
    mostly_german = (
        f"{generate_text(rng, 10_000, 'en')} {generate_text(rng, 20_000, 'de')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301"),
        (4, "日本語"),
        *[(None, mostly_german)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert to_sorted_rows(identifier.identify(docs)) == [
        *[(None, "de", 1.0)] * 2,
        *[(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
        (4, "fi", 0.0),
    ]
    identified_df = identifier.keep_identified(docs)
    assert identified_df.columns == docs.columns
    assert [(row.lang, row.score) for row in identified_df.collect()] == [
        ("de", "my score")
    ] * 2


def test_falls_back_to_join_when_changed_rows_exceed_broadcast_limit(
    spark, identifier, monkeypatch
):
    monkeypatch.setattr(language_id, "BROADCAST_ENTRIES", 0)
    german = generate_text(random.Random(15), 20, "de")
    docs = documents(
        spark, [(1, german, "de"), (2, german, "en"), (3, german), (4, "12", "de")]
    )
    identified_df = identifier.keep_identified(docs).select("doc_id", "lang")
    assert to_sorted_rows(identified_df) == [(1, "de"), (2, "de"), (3, "de")]


def test_model_respects_max_entries(training):
    levels = fit_language_identifier(training, max_entries=100).levels
    assert sum(len(level.gain) for level in levels.values()) == 100


def test_identifies_word_seen_once_in_large_corpus(spark):
    # Synthetic words: the rare English word consists of n-grams common in the German words.
    rows = [(1, "the " * 200_000 + "schung", "en"), (2, "schunge geschung", "de")]
    identifier = fit_language_identifier(documents(spark, rows))
    assert (
        identifier.identify(documents(spark, [(1, "schung")])).first().lang_pred == "en"
    )


@pytest.mark.parametrize("max_entries", [0, 100, 5000])
def test_predictions_are_independent_of_broadcast_limit(
    spark, training, identifier, max_entries
):
    rng = random.Random(14)
    texts = [
        generate_text(rng, num_words, lang)
        for lang in SYLLABLES
        for num_words in (1, 1, 2, 3, 50)
    ]
    texts += [None, "", "12", "日本語 ch", "qqßqq", "ch st ch", "e", "kkassalle", "sta"]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *[(None, texts[3])] * 2])
    )
    bounded = fit_language_identifier(training, max_entries=max_entries)
    assert_same_rows(bounded.identify(docs), to_sorted_rows(identifier.identify(docs)))
    assert_same_rows(
        bounded.keep_identified(docs), to_sorted_rows(identifier.keep_identified(docs))
    )
    assert bounded.stored and bounded.identify(documents(spark, [])).isEmpty()


def test_predictions_match_reference(spark, training, identifier):
    def extract_features(word: str, level: int) -> list[str]:
        padded = f" {word} " if level > 1 else word
        starts = range(len(padded) - level + 1)
        return [padded[start : start + level] for start in starts] if level else [word]

    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W\d_]+", text.lower())

    counts = {(lang, level): Counter() for lang in SYLLABLES for level in range(6)}
    for text, lang in training.select("text", "lang").dropna().collect():
        for word, level in itertools.product(tokenize(text), range(6)):
            counts[lang, level].update(extract_features(word, level))
    unseen_prob = 1 / (100 * max(counter.total() for counter in counts.values()))

    def compute_log_prob(word: str, lang: str) -> float:
        for level in (0, 5, 4, 3, 2, 1):
            lang_counts, all_counts = counts[lang, level], [
                counts[other, level] for other in SYLLABLES
            ]
            known = [
                feature
                for feature in extract_features(word, level)
                if any(counter[feature] for counter in all_counts)
            ]
            if known:
                return np.log(
                    [
                        lang_counts[feature] / lang_counts.total() or unseen_prob
                        for feature in known
                    ]
                ).mean()

    rng = random.Random(13)
    texts = [
        f"{generate_text(rng, 1, 'en')}{generate_text(rng, 1, 'de')} {generate_text(rng, 1, 'fi')}"
        for _ in range(60)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        likelihoods = np.exp(
            [
                sum(compute_log_prob(word, lang) for word in tokenize(text))
                for lang in SYLLABLES
            ]
        )
        expected.append(
            (
                doc_id,
                [*SYLLABLES][likelihoods.argmax()],
                likelihoods.max() / likelihoods.sum(),
            )
        )
    assert_same_rows(identifier.identify(documents(spark, enumerate(texts))), expected)


def test_ties_are_broken_by_language_code(spark):
    docs = documents(spark, [(1, "same", "sv"), (2, "same", "da")])
    assert to_sorted_rows(fit_language_identifier(docs).identify(docs)) == [
        (1, "da", 0.5),
        (2, "da", 0.5),
    ]


def test_empty_tables(spark, identifier):
    assert identifier.identify(documents(spark, [])).isEmpty()
    empty_model = fit_language_identifier(documents(spark, []))
    assert to_sorted_rows(empty_model.identify(documents(spark, [(1, "word")]))) == [
        (1, "und", 0.0)
    ]
