"""Test PII detection and redaction. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabrisk.llm.mentions import ENTITY_KINDS, UNKNOWN_KIND, extract_mentions
from tabrisk.llm.personal_data import PiiDetector
from tests.llm.brute_force import find_pii_by_pattern
from tests.llm.corpus import (
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aZ09.@+-_ ()%\né",
    "\N{GRINNING FACE}",
    "ann@example.org",
    "10.0.0.255",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "000000000000",
    "+1 (555) 010-0199",
]


def collect_mentions(spark, texts):
    mentions_df = documents(spark, enumerate(texts)).select(
        extract_mentions(F.col("text"))
    )
    return [row[0] for row in mentions_df.collect()]


def test_known_pii_formats_match_reference_regexes(spark):
    rng = random.Random(42)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(1500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+4111 1111 1117",
        " ".join(texts),
    ]
    seen_kinds = set()
    for text, mentions in zip(texts, collect_mentions(spark, texts), strict=True):
        regex_spans = [
            (ENTITY_KINDS[m.kind], m.start, m.end)
            for m in mentions
            if m.kind != UNKNOWN_KIND
        ]
        assert regex_spans == find_pii_by_pattern(text), text
        covered = {
            offset for _, start, end in regex_spans for offset in range(start, end)
        }
        unknown_ranges = (
            range(m.start, m.end) for m in mentions if m.kind == UNKNOWN_KIND
        )
        assert all(covered.isdisjoint(offsets) for offsets in unknown_ranges)
        seen_kinds |= {kind for kind, _, _ in regex_spans}
    assert seen_kinds == set(ENTITY_KINDS)


def test_long_runs_and_many_matches_do_not_hang_or_overflow(spark):
    runs = ["a" * 10**6, "1" * 10**6, "1 " * 10**5, "a." * 10**5, "+1" + " " * 10**6]
    texts = [*runs, "x@" + "y." * 10**5, "10.0.0.1 é " * 20_000]
    assert [len(mentions) for mentions in collect_mentions(spark, texts)] == [0] * 5 + [
        1,
        20_000,
    ]


def test_mentions_include_context_patterns(spark):
    values = [
        "(555) 010-0123",
        "ann [at] example [dot] org",
        "fe80::1c2d",
        "@ann_doe",
        "AB-12345",
    ]
    texts = [
        f"Please, Call me: {value}. Thank you!"
        for value in [*values, "12345", "tomorrow"]
    ]
    mentions = collect_mentions(spark, texts)
    assert [
        text[m.start : m.end] for text, row in zip(texts, mentions) for m in row
    ] == values
    assert mentions[0][0].patterns == ["me _", "call me _", "_ thank", "_ thank you"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus that needs two rounds of pattern bootstrapping.

    The "ring" pattern is learned from full phone numbers, then "hotline" is learned from the
    short numbers that "ring" matches.
    """
    rng = random.Random(43)
    short_numbers = [f"555 01{n:02d}" for n in range(8)]
    lines = [f"ring +1 202 555 01{n:02d}" for n in range(40)] + [
        f"ring {n}" for n in short_numbers
    ]
    lines += [f"hotline {n}" for n in [*short_numbers, "555 0999"]] + ["so 555 0999"]
    # Most identifiers after "the" are emails, but "the" is rarely followed by an identifier.
    lines += [f"the u{n}@example.org" for n in range(20)] + [
        "the ISO-9001",
        "the end " * 200,
    ]
    # No pattern should be learned from one repeated address, or from a few addresses among many
    # other identifiers.
    lines += ["ask bob@example.org"] * 30 + ["ask room-101"]
    lines += [f"build 10.0.0.{n}" for n in range(6)] + [
        f"build v1.2.{n}00" for n in range(9)
    ]
    emoji = "\N{GRINNING FACE}"
    rows = [
        (n, f"{emoji} {line}; {generate_text(rng, 1)}x{'y' * n}")
        for n, line in enumerate(lines)
    ]
    rows += [(498, "pay 4111111111111111"), (499, "pay x_1 4111111111111111")]
    rows += [(500, None), (501, ""), (None, "ring 555 0100"), rows[40]]
    rows += [(502, "\ufeffa 1.2.3.4@example.org\ufeff +4111 1111 1117")]
    return with_conflicting_columns(documents(spark, rows)).withColumn(
        "number", F.lit(1)
    )


def test_bootstrapping_finds_new_identifiers_without_semantic_drift(corpus):
    findings = PiiDetector().find(corpus)
    patterns = findings.patterns.select(
        "pattern", "kind", "round", "confidence"
    ).collect()
    ring_confidence = round(40 / 49, 6)
    hotline_confidence = round(8 * ring_confidence / 10, 6)
    assert sorted(patterns) == [
        ("hotline _", "phone", 2, hotline_confidence),
        ("ring _", "phone", 1, ring_confidence),
    ]

    texts = dict(corpus.select("doc_id", "text").collect())
    rows = findings.spans.collect()
    detected = [
        (texts[row.doc_id][s.start : s.end], s.round) for row in rows for s in row.spans
    ]
    learned = [
        (value, round_number) for value, round_number in detected if round_number
    ]
    expected = [(f"555 01{n:02d}", 1) for n in [*range(8), *range(8), 0, 0]] + [
        ("555 0999", 2)
    ] * 2
    expected.append(("4111111111111111", 1))
    assert sorted(learned) == sorted(expected)
    for doc_id, spans in rows:
        regex_spans = [(s.kind, s.start, s.end) for s in spans if not s.round]
        assert regex_spans == find_pii_by_pattern(texts[doc_id])
    assert len(rows) == corpus.count() and not uses_python_udf(findings.spans)


def test_redaction_replaces_only_detected_spans(corpus):
    redacted_df = PiiDetector(rounds=1).redact(corpus)
    assert redacted_df.dtypes == corpus.dtypes
    before, after = (
        {row.doc_id: row for row in df.collect()} for df in (corpus, redacted_df)
    )
    assert after[40].text == before[40].text.replace("555 0100", "[PHONE]")
    assert (after[None].text, after[None].n_chars) == ("ring [PHONE]", 12)
    assert after[502].text == "\ufeffa [EMAIL][IP]\ufeff [PHONE][CARD]"
    assert all(after[doc_id] == before[doc_id] for doc_id in (56, 57, 78, 500, 501))


def test_empty_table_has_no_findings(spark):
    findings = PiiDetector().find(documents(spark, []))
    assert findings.spans.isEmpty() and findings.patterns.isEmpty()
