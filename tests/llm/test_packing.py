"""Test per-word tokenization, packing plans and the sequence packing round trip."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabrisk.llm.packing import assign_to_sequences, pack_documents
from tabrisk.llm.packing_plan import (
    iter_exact_fit_combinations,
    solve_nnls_repeats,
    plan_windows,
)
from tabrisk.llm.tokenization import Encoder, get_tokenizer_path
from tabrisk.sources.tables import create_local_df
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003aé中1.'",
    "'s",
    "'ll",
    "  ",
    "word",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    path = get_tokenizer_path(request.param)
    return Encoder(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_token_ids_match_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert counts.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 17, 10**10]), min_size=1, max_size=24))
def test_plan_packs_every_chunk_exactly_once(counts):
    packed_counts = Counter()
    for sizes, repeats in plan_windows(np.array([0, *counts])):
        assert sum(sizes) <= len(counts) and repeats > 0
        for size in sizes:
            packed_counts[size] += repeats
    assert [packed_counts[size + 1] for size in range(len(counts))] == counts


def test_nnls_solution_is_optimal_and_padding_is_low():
    histogram = np.bincount(np.random.default_rng(4).integers(1, 65, 50_000))
    combinations = list(iter_exact_fit_combinations(set(range(1, 65)), 64, 64, 3))
    matrix = np.array([np.bincount(sizes, minlength=65) for sizes in combinations]).T
    repeats = np.zeros(len(combinations))
    for index, value in solve_nnls_repeats(combinations, histogram).items():
        repeats[index] = value
    gradient = matrix.T @ (histogram - matrix @ repeats)
    assert repeats.min() >= 0 and gradient.max() < 0.011
    assert np.abs(gradient[repeats > 0]).max() < 1e-6
    num_windows = sum(pattern.repeats for pattern in plan_windows(histogram))
    assert num_windows * 64 < 1.003 * (histogram @ np.arange(65))


def reference_packing(lengths: list[int], window: int) -> list[tuple[int, int, int]]:
    """Fill the planned windows sequentially and return each chunk's ID, sequence ID and offset."""
    pending_by_length = defaultdict(deque)
    for chunk_id, length in enumerate(lengths):
        pending_by_length[length].append(chunk_id)
    patterns = plan_windows(np.bincount(lengths, minlength=window + 1))
    windows = [
        sorted(sizes, reverse=True)
        for sizes, repeats in patterns
        for _ in range(repeats)
    ]
    return [
        (pending_by_length[size].popleft(), sequence_id, sum(sizes[:index]))
        for sequence_id, sizes in enumerate(windows)
        for index, size in enumerate(sizes)
    ]


def test_layout_matches_sequential_reference(spark, many_slices, monkeypatch):
    rng = random.Random(6)
    lengths = [rng.choice([32, 5, rng.randint(1, 32)]) for _ in range(900)]
    rows = [
        (chunk_id, chunk_id, 0, length, length)
        for chunk_id, length in enumerate(lengths)
    ]
    schema = "piece_id long, doc_id long, start long, length long, doc_tokens long"
    chunks_df = create_local_df(spark, rows, schema)
    expected = reference_packing(lengths, 32)

    def get_lengths_by_position(layout) -> list[tuple]:
        return sorted(
            (sequence_id, offset, lengths[chunk_id])
            for chunk_id, sequence_id, offset in layout
        )

    # Partitioning only permutes the positions of equal-length chunks.
    partitioned_layout = assign_to_sequences(
        chunks_df, 32, depth=3, length_classes=32
    ).collect()
    assert sorted(row.piece_id for row in partitioned_layout) == list(range(900))
    assert get_lengths_by_position(partitioned_layout) == get_lengths_by_position(
        expected
    )
    monkeypatch.setattr("tabrisk.llm.packing.slice_count", lambda session: 1)
    assert_same_rows(
        assign_to_sequences(chunks_df, 32, depth=3, length_classes=32), expected
    )


def test_documents_round_trip_through_packed_sequences(spark, many_slices):
    rng = random.Random(5)
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 70), "de")) for doc_id in range(300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (302, generate_text(rng, 20_000)),
        (None, "no id"),
        rows[0],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    packing = pack_documents(docs, path, window=100, end_id=7, length_classes=50)
    sequences = {
        row.sequence_id: row for row in packing.sequences(padding_id=-1).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    for chunk in packing.placed().collect():
        ids = sequences[chunk.sequence_id].input_ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual.update(
            (chunk.doc_id, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
    encode = Tokenizer.from_file(path).encode
    expected = Counter()
    for doc_id, text in rows:
        expected.update(
            (doc_id, *indexed_token)
            for indexed_token in enumerate([*encode(text or "").ids, 7])
        )
    assert actual == expected
    for row in sequences.values():
        num_tokens = sum(row.lengths)
        assert row.input_ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [-1] * (100 - num_tokens)
        )
    assert len(sequences) * 100 < 1.03 * expected.total()


@pytest.mark.parametrize("texts, expected", [(4, [7] * 4), (5, [7] * 5 + [-1] * 11)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, texts, expected):
    docs = documents(spark, [(doc_id, "") for doc_id in range(texts)])
    packing = pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), window=16, end_id=7
    )
    assert [row.input_ids for row in packing.sequences(padding_id=-1).collect()] == [
        expected
    ]


def test_empty_table(spark):
    packing = pack_documents(
        documents(spark, []), get_tokenizer_path("byte_bpe_50k.json")
    )
    assert packing.placed().isEmpty()
