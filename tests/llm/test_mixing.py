"""Test source mixing: target allocation, proportional scheduling and block layout."""

from __future__ import annotations

import random
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash

from tabrisk.llm.mixing import (
    allocate_capped_targets,
    find_golden_stride,
    mix_sources,
    build_schedule,
)
from tests.llm.brute_force import words_of
from tests.llm.corpus import documents, uses_python_udf, with_conflicting_columns
from tests.support import to_sorted_rows

WEIGHTS = {"web": 3, "books": 4, None: 1}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["web"] * 150 + ["books"] * 10 + [None] * 40 + ["unwanted"] * 5
    generated = [
        (n, "w " * rng.randint(1, 60), None, source) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (300, None, None, "web"),
        (301, " \n", None, "empty"),
        (302, "w\t" * 9000, None, "web"),
    ]
    return generated + edge_cases


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "no id", None, "web")])
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, WEIGHTS, budget=1.2, block_words=50)


def test_excess_is_redistributed_by_weight():
    assert allocate_capped_targets([3, 1, 2, 0], [10, 100, 100, 100], 100) == [
        10,
        30,
        60,
        0,
    ]
    assert allocate_capped_targets([3, 1, 2], [10, 100, 45], 100) == [10, 45, 45]
    assert allocate_capped_targets([1, 1], [5, 0], 100) == [5, 0]
    with pytest.raises(ValueError, match="weights"):
        allocate_capped_targets([-1], [5], 1)


def test_every_schedule_prefix_preserves_source_proportions(spark, many_slices):
    block_counts = [3000, 0, 1, 700, 1299]
    _, source, block = np.array(to_sorted_rows(build_schedule(spark, block_counts))).T
    for source_index, count in enumerate(block_counts):
        assert block[source == source_index].tolist() == list(range(count))
        ideal = np.arange(1, 5001) * count / 5000
        assert np.abs(np.cumsum(source == source_index) - ideal).max() < 4
    assert find_golden_stride(10**12) / 10**12 == pytest.approx(0.618034)


def test_sources_meet_targets_in_fixed_size_blocks(mix, rows):
    usage = mix.usage().toPandas()
    assert dict(zip(usage.doc_id, usage["size"])) == {
        row[0]: len(words_of(row[1])) for row in rows
    }
    assert (usage.taken <= 2 * usage["size"]).all()
    by_source = usage.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "max"}
    )
    assert (by_source.taken == by_source.target.round()).all()
    assert by_source.target.sum() == pytest.approx(1.2 * usage["size"].sum())
    assert by_source.taken["unwanted"] == by_source.taken["empty"] == 0

    chunks = mix.pieces.toPandas().sort_values(["slot", "offset"])
    words_by_slot = chunks.groupby("slot").words
    assert words_by_slot.sum().index.tolist() == list(range(words_by_slot.ngroups))
    assert (words_by_slot.sum() != 50).sum() <= len(WEIGHTS)
    assert (chunks.offset == words_by_slot.cumsum() - chunks.words).all()
    assert not uses_python_udf(mix.usage())


def test_document_copy_counts_match_usage(mix, docs):
    usage = mix.usage().where("size > 0").collect()
    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    expected_copies = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in usage}
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_mix_is_independent_of_partitioning(mix, docs):
    repartitioned_mix = mix_sources(
        docs.repartition(5), WEIGHTS, budget=1.2, block_words=50
    )
    assert to_sorted_rows(repartitioned_mix.pieces) == to_sorted_rows(mix.pieces)


def test_empty_table_and_too_many_sources(spark, docs):
    assert mix_sources(documents(spark, []), WEIGHTS).usage().isEmpty()
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(docs, WEIGHTS, max_sources=2)


def reference_xxhash64(seed: int, epoch: int, doc_id: int) -> int:
    """Reproduce Spark's ``xxhash64`` for two integers and a long."""
    digest = 42
    for fmt, value in [("<i", seed), ("<i", epoch), ("<q", doc_id)]:
        digest = xxhash.xxh64_intdigest(struct.pack(fmt, value), digest)
    return struct.unpack("<q", struct.pack("<Q", digest))[0]


def test_word_positions_match_reference_schedule(spark, many_slices):
    rng = random.Random(3)
    sources = ["books", "web", None]
    doc_specs = [
        (doc_id, rng.randrange(40), rng.choice(sources)) for doc_id in range(200)
    ]
    totals = [
        sum(size for _, size, source in doc_specs if source == name) for name in sources
    ]
    weights = [WEIGHTS[name] for name in sources]
    targets = allocate_capped_targets(
        weights, [2 * total for total in totals], 1.5 * sum(totals)
    )
    block_iterators = []
    for name, target in zip(sources, targets):
        shuffled = sorted(
            (epoch, reference_xxhash64(5, epoch, doc_id), doc_id, size)
            for epoch in range(2)
            for doc_id, size, source in doc_specs
            if source == name
        )
        words = [
            (doc_id, word) for *_, doc_id, size in shuffled for word in range(size)
        ][: round(target)]
        blocks = [words[start : start + 50] for start in range(0, len(words), 50)]
        block_iterators += [iter(blocks)] * len(blocks)
    num_slots = len(block_iterators)
    stride = find_golden_stride(len(block_iterators))
    expected = [
        (slot, offset, *word)
        for slot in range(num_slots)
        for offset, word in enumerate(next(block_iterators[slot * stride % num_slots]))
    ]

    docs = documents(
        spark,
        [(doc_id, "word " * size, "en", source) for doc_id, size, source in doc_specs],
    )
    actual = [
        (chunk.slot, chunk.offset + word, chunk.doc_id, chunk.first_word + word)
        for chunk in mix_sources(
            docs, WEIGHTS, 1.5, block_words=50, seed=5
        ).pieces.collect()
        for word in range(chunk.words)
    ]
    assert sorted(actual) == expected
