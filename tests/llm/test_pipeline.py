"""Test each pipeline stage on the previous stage's output. All documents are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabrisk.llm.queries import TOKENIZER
from tabrisk.llm.tokenization import get_tokenizer_path
from tests.llm.brute_force import words_of
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN = range(150)
UNIDENTIFIED = range(200, 204)
COPIES = range(210, 213)
QUOTING = range(220, 222)


@pytest.fixture(scope="module")
def rows():
    rng, languages = random.Random(26), [*SYLLABLES]
    generated = []
    for doc_id in CLEAN:
        lang = rng.choice(languages)
        source = rng.choice(["a", "b", None])
        text = generate_text(rng, 6000 if doc_id == 9 else 200, lang)
        generated.append((doc_id, text, lang if doc_id % 10 else None, source))
    passage = generate_text(rng, 51)
    original = generated[1]
    generated += zip(UNIDENTIFIED, [None, "", "1 + 2", "日本語 の 文"])
    generated += [
        (doc_id, original[1] + suffix, *original[2:])
        for doc_id, suffix in zip(COPIES, ["", " an", " on"])
    ]
    generated += [
        (doc_id, f"{generate_text(rng, 60)} {doc_id}:{passage}", "en", "a")
        for doc_id in QUOTING
    ]
    return [*generated, original, (None, generate_text(rng, 50), "en", "a")]


@pytest.fixture(scope="module")
def written(spark, rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    names = ["../documents.parquet", *(name for name, _ in corpus_pipeline.STAGES)]
    return [spark.read.parquet(f"{data_dir}/out/{name}") for name in names]


def test_each_filter_removes_only_targeted_content(written, rows):
    assert all(df.dtypes == written[0].dtypes for df in written[:-1])
    identified, near_deduped, suffix_deduped = (
        {row.doc_id: row for row in df.collect()} for df in written[1:4]
    )
    assert set(identified) == {*CLEAN, *COPIES, *QUOTING, None}
    assert all(row.lang in SYLLABLES for row in identified.values())
    assert set(near_deduped) == set(suffix_deduped) == {*CLEAN, *QUOTING}
    assert [suffix_deduped[doc_id].text for doc_id in CLEAN] == [
        row[1] for row in rows[: len(CLEAN)]
    ]
    for doc_id in QUOTING:
        unique_prefix = near_deduped[doc_id].text.split(":")[0]
        assert (suffix_deduped[doc_id].text, suffix_deduped[doc_id].n_chars) == (
            unique_prefix,
            len(unique_prefix),
        )


def test_packed_tokens_match_mixed_documents(written):
    deduped, mixed, packed = (df.collect() for df in written[3:])
    word_counts = [
        sum(len(words_of(row.text)) for row in table) for table in (deduped, mixed)
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(1.5, abs=0.1)
    assert set(mixed) <= set(deduped) and max(Counter(mixed).values()) == 2

    encode = Tokenizer.from_file(get_tokenizer_path(TOKENIZER)).encode
    expected = []
    actual = []
    for row in mixed:
        expected += [
            (row.doc_id, *indexed_token)
            for indexed_token in enumerate([*encode(row.text).ids, 0])
        ]
    for chunk in packed:
        ids = np.frombuffer(chunk.tokens, "<u2").tolist()
        actual += [
            (chunk.doc_id, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        ]
    assert sorted(actual) == sorted(expected)


def test_language_stage_keeps_texts_with_words_when_corpus_is_unlabelled(spark):
    rows = [
        (1, generate_text(random.Random(27), 40)),
        (2, "日本語"),
        (3, None),
        (4, ""),
        (5, "1 + 2"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert (
        corpus_pipeline.identify_language(spark, docs, "unused").collect()
        == docs.collect()[:2]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_table(spark, name, stage):
    assert stage(spark, documents(spark, []), "unused").isEmpty()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("near_dedup", [1, 2, 3, 4]),
        ("suffix_dedup", [1, 2, 3, 4]),
        ("source_mix", [3, 4]),
        ("packing", [None, 1, 2, 3, 4]),
    ],
)
def test_downstream_stage_handles_null_empty_long_and_duplicate_rows(
    spark, name, expected
):
    rng = random.Random(28)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(rng, 20_000)),
        (4, generate_text(rng, 30)),
        (None, "nobody's"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[3]]))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert {row.doc_id for row in result_df.select("doc_id").collect()} == set(expected)
