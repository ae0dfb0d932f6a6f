"""Locate known types of personal data (PII) and other identifier-like strings in text.

Everything here is a column expression that runs in time roughly linear in the text length. Offsets
are zero-based and measured in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for the mention in a lexical pattern, such as "write to _".
SLOT = "_"

_CONTEXT_CHARACTERS = 64
_IDENTIFIER_LENGTHS = 6, 128


class EntityPattern(NamedTuple):
    """A regular expression and a validator for its matches."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            term = F.substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + F.when(term > 9, term - 9).otherwise(term)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return _let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent a long run of
# letters or digits from being rescanned at every position, or from overflowing the stack.
ENTITY_PATTERNS = {
    "email": EntityPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": EntityPattern(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    "card": EntityPattern(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": EntityPattern(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
ENTITY_KINDS = list(ENTITY_PATTERNS)

# A mention's ``kind`` is its index in ENTITY_KINDS, or this value for a generic identifier.
UNKNOWN_KIND = len(ENTITY_KINDS)

_OBFUSCATED_EMAIL_PATTERN = r"[\p{L}0-9._-]{1,64}+ ?[\[(]at[\])] ?[\p{L}0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}0-9-]++)++"
_DIGIT_GROUPS_PATTERN = r"\(?[0-9]++(?:[ ()./-]{1,2}+[0-9]++(?![\p{L}@_]))++"
_CODE_PATTERN = r"(?![.+-])[\p{L}.+-]{0,64}+[0-9@_](?:[.:/+-]{0,2}+[\p{L}0-9@_])*+"
_IDENTIFIER = EntityPattern(
    rf"(?<![\p{{L}}0-9@_])(?:{_OBFUSCATED_EMAIL_PATTERN}|{_DIGIT_GROUPS_PATTERN}|{_CODE_PATTERN})",
    lambda value: F.length(value).between(*_IDENTIFIER_LENGTHS),
)

# Every mention contains one of these characters, which are much cheaper to search for.
_PREFILTER_PATTERN = r"[0-9@_\[(]"


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercased runs of letters, the words used in lexical patterns."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def extract_mentions(text: Column) -> Column:
    """Extract mentions, sorted by ``start`` and then ``kind``. Each also has its ``end``, a hash
    of its value as ``instance``, and the surrounding lexical ``patterns``.

    Each of :data:`ENTITY_PATTERNS` contributes its leftmost non-overlapping matches that pass
    validation. A generic identifier is included only if it overlaps none of those.
    """
    candidates = [
        _matches(text, kind, entity)
        for kind, entity in enumerate([*ENTITY_PATTERNS.values(), _IDENTIFIER])
    ]
    mentions = _let(F.sort_array(F.concat(*candidates)), _drop_overlapping_identifiers)
    return F.when(text.rlike(_PREFILTER_PATTERN), mentions).otherwise(F.array())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if a nested lambda uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(exponents, array, scan_step)

    return _let(values, scan)


def _matches(text: Column, kind: int, entity: EntityPattern) -> Column:
    """Return the valid matches of ``entity`` as mentions.

    Spark does not report match offsets, so they are derived from the lengths of matches and gaps.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            fields = {
                "start": end - F.length(values[i]),
                "kind": F.lit(kind),
                "end": end,
                "instance": F.unhex(F.md5(F.lower(values[i]))),
                "patterns": _build_context_patterns(gaps[i], gaps[i + 1]),
            }
            mention = F.struct(*(value.alias(name) for name, value in fields.items()))
            return F.when(entity.is_valid(values[i]), mention)

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        ends = _prefix_scan(segment_lengths, operator.add)
        return F.filter(
            F.transform(ends, build_mention), lambda mention: mention.isNotNull()
        )

    def locate_if_nonempty(values: Column) -> Column:
        mentions = _let(
            F.split(text, entity.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, mentions).otherwise(F.array())

    return _let(
        F.regexp_extract_all(text, F.lit(entity.pattern), 0), locate_if_nonempty
    )


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build lexical patterns from the one- and two-word contexts on each side of the slot."""

    def build_left_patterns(words: Column) -> Column:
        unigram = F.concat(F.try_element_at(words, F.lit(-1)), F.lit(f" {SLOT}"))
        return F.array(
            unigram, F.concat(F.try_element_at(words, F.lit(-2)), F.lit(" "), unigram)
        )

    def build_right_patterns(words: Column) -> Column:
        unigram = F.concat(F.lit(f"{SLOT} "), F.get(words, 0))
        return F.array(unigram, F.concat(unigram, F.lit(" "), F.get(words, 1)))

    window = F.lit(_CONTEXT_CHARACTERS)
    left = extract_words(F.substring(before, -window, window))
    right = extract_words(F.left(after, window))
    return F.filter(
        F.concat(_let(left, build_left_patterns), _let(right, build_right_patterns)),
        lambda p: p.isNotNull(),
    )


def _drop_overlapping_identifiers(mentions: Column) -> Column:
    """Drop generic identifiers that overlap another mention.

    Identifiers never overlap each other, so any overlap is with a mention of a known kind.
    """

    def filter_overlaps(running_max_ends: Column) -> Column:
        def should_keep(mention: Column, i: Column) -> Column:
            overlaps_prev = F.get(running_max_ends, i - 1) > mention["start"]
            overlaps_next = F.get(mentions, i + 1)["start"] < mention["end"]
            return (mention["kind"] != UNKNOWN_KIND) | ~F.coalesce(
                overlaps_prev | overlaps_next, F.lit(False)
            )

        return F.filter(mentions, should_keep)

    return _let(_prefix_scan(mentions["end"], F.greatest), filter_overlaps)
