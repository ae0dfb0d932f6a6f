"""Tests for difference covers, suffix arrays and exact substring deduplication."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabrisk.llm.difference_cover import (
    COVERS,
    DifferenceCoverSample,
    build_suffix_array,
)
from tabrisk.llm.repeated_passages import (
    find_long_passages,
    remove_repeats,
    deduplicate_passages,
)
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def test_difference_covers_include_every_offset():
    for period, residues in COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(
            range(period)
        )
    for length in range(16, 1000):
        sample = DifferenceCoverSample.for_repeats_of(length)
        assert 0 < sample.depth <= length - sample.period + 1
    with pytest.raises(ValueError, match="at least 16"):
        DifferenceCoverSample.for_repeats_of(15)


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 5))
def test_suffix_array_matches_naive_sort(pattern, repeats):
    symbols = pattern * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "length, bucket_bytes", [(400, 1 << 20), (400, 3000), (16, 200)]
)
def test_remove_repeats_matches_brute_force(spark, many_slices, length, bucket_bytes):
    rng = random.Random(8)

    def rand_str(size: int) -> str:
        return "".join(rng.choices("abcdefgh", k=size))

    common = rand_str(length + 70)
    repeated = rand_str(length + 9)
    to_split = rand_str(length + 2)
    texts = [
        rand_str(rng.randrange(300)) + common + rand_str(rng.randrange(300))
        for _ in range(30)
    ]
    for delta in [-1, 0, 1] * 15:
        shared = rand_str(length + delta)
        texts += [
            f"{rand_str(rng.randrange(200))}{marker}{shared}{marker}" for marker in "XY"
        ]
    texts += [
        f"{repeated}-{repeated}",
        to_split,
        to_split[: length // 2],
        to_split[length // 2 :],
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "xw" * 6000,
        common[:length],
        None,
        "",
        "short",
    ]
    texts += [generate_text(rng, 150, "de")] * 3 + [
        generate_text(rng, 20_000, "fi") + common
    ]
    rows = list(enumerate(texts, -3))

    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[40], (None, to_split)])
    )
    actual = {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in remove_repeats(docs_df, length, bucket_bytes).collect()
    }
    assert actual == remove_duplicate_spans(rows, length)


def test_repeat_over_one_megabyte_yields_single_span(spark):
    shared = random.Random(10).randbytes(600_000).hex()
    rows = [(1, f"({shared})"), (2, f"[[{shared}]]")]
    actual = remove_repeats(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.spans, bytes(row.kept)) for row in actual) == [
        (1, [(1, 1_200_001)], b"()"),
        (2, [(2, 1_200_002)], b"[[]]"),
    ]


def test_deduplication_leaves_no_partial_utf8_characters(spark):
    shared = generate_text(random.Random(9), 30)
    # Characters adjacent to the passage share a byte across documents, so the span splits them.
    rows = [
        (1, f"one é{shared}ä two"),
        (2, f"uno ©{shared}ö dos"),
        (3, f"\n{shared}"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = deduplicate_passages(docs_df, 50)
    assert deduped_df.columns == docs_df.columns
    actual = sorted(
        (row.doc_id, row.text, row.n_chars, row.kept) for row in deduped_df.collect()
    )
    expected = [(1, "one  two", 8), (2, "uno  dos", 8), (4, None, 0)]
    assert actual == [(*row, "my kept") for row in expected]


def test_finds_passages_over_50_words_even_under_400_bytes(spark):
    longer = " ".join(f"a{n:03d}" for n in range(51))
    shorter = " ".join(f"b{n:03d}" for n in range(50))
    rows = enumerate(
        [f"x{longer}x", f"yy{longer}y", f"z{shorter}z", f"w{shorter}w", None], 1
    )
    actual = find_long_passages(documents(spark, rows)).collect()
    assert sorted(actual) == [(1, [(1, 255)]), (2, [(2, 256)])]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
