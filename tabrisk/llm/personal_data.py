"""PII detection by format matching, extended with context patterns learned from the corpus.

Bootstrapping follows Brin (1998) and Agichtein and Gravano (2000). Values in a known format, such
as valid card numbers, are the seeds. Lexical patterns, such as "call me _", and the distinct
identifiers that fill their slots form a bipartite graph. A pattern is trusted if most of its
identifiers are known. Its remaining identifiers, such as phone numbers without a country code,
then join the known set and may qualify further patterns in the next round.

Two safeguards limit semantic drift. A pattern is eligible only if its context words often appear
next to an identifier across the corpus, which excludes "of the _". Confidence scores are also
frozen on first assignment, which prevents self-reinforcement.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import label_at
from tabrisk.llm.mentions import (
    ENTITY_KINDS,
    SLOT,
    UNKNOWN_KIND,
    extract_mentions,
    extract_words,
)
from tabrisk.llm.scratch import Scratch, lasting_table
from tabrisk.llm.texts import sanitize_text
from tabrisk.operators.joins import balanced_join

_MAX_BROADCAST_CUES = 1_000_000

# Round confidences so that results do not depend on floating-point summation order.
_DIGITS = 6


@dataclass(frozen=True)
class PiiFindings:
    """``rows`` holds each input ``row`` and its ``spans``; ``patterns`` holds the trusted patterns.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``confidence``, and
    the ``round`` that detected it (0 for a format match). Spans are sorted by start, then kind. A
    learned span inherits the dominant kind of its highest-confidence pattern.
    """

    rows: DataFrame
    patterns: DataFrame

    @property
    def spans(self) -> DataFrame:
        """``doc_id`` and ``spans`` for each row."""
        return self.rows.select("row.doc_id", "spans")


@dataclass(frozen=True)
class PiiDetector:
    """PII detector that bootstraps context patterns for up to ``rounds`` rounds.

    A pattern is trusted once ``min_support`` distinct known values fill its slot and their summed
    confidence, divided by (its distinct value count + 1), reaches ``min_confidence``. It is eligible
    only if an identifier fills the slot in at least ``min_share`` of its context words' occurrences.
    """

    rounds: int = 4
    min_support: int = 5
    min_confidence: float = 0.6
    min_share: float = 0.2

    def __post_init__(self) -> None:
        if self.rounds < 1:
            raise ValueError(f"at least 1 round is needed, not {self.rounds}")

    def find(self, docs: DataFrame) -> PiiFindings:
        """Learn patterns from the full text of all documents and return the PII spans in each.

        Null or empty texts have no spans. A long text needs a few times its size in memory. Every
        row gets a result, including duplicates and rows with a null id; a repeated value counts once
        toward a pattern's support. Ties between kinds resolve in the order email, ip, card, phone,
        and thresholds are inclusive. Empty input returns no rows, and other columns are ignored.
        Intermediate tables store digests of the detected values, not the raw values.
        """
        return self._find(docs, F.struct("doc_id"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with each span from :meth:`find` replaced by a tag such as ``[EMAIL]``.

        Overlapping spans are fully redacted, with one tag each. ``n_chars``, if present, is updated
        to match the text. Rows without spans and all other columns are unchanged.
        """
        row = F.col("row").withField("text", F.col("cleaned"))
        if "n_chars" in docs.columns:
            length = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
            row = row.withField("n_chars", length)
        # UTF-32 is fixed-width, so an offset can be located without scanning from the start.
        utf32_text = F.when(
            F.size("spans") > 0, F.encode(F.make_valid_utf8("row.text"), "UTF-32")
        )
        redacted = F.transform(
            F.array(utf32_text), lambda text: _redact_spans(text, F.col("spans"))
        )[0]
        return (
            self._find(docs, F.struct("*"))
            .rows.withColumn("cleaned", redacted)
            .select(
                F.inline(
                    F.array(F.when(F.size("spans") > 0, row).otherwise(F.col("row")))
                )
            )
        )

    def _find(self, docs: DataFrame, row: Column) -> PiiFindings:
        texts = docs.select(row.alias("row"), sanitize_text())
        row_id = F.monotonically_increasing_id().alias("number")
        annotated = texts.select(
            "row", row_id, extract_mentions(F.col("text")).alias("mentions")
        )
        rows = lasting_table(annotated, "mentions")
        mentions = rows.select("number", F.inline("mentions"))

        with Scratch(docs.sparkSession, "patterns") as scratch:
            links = scratch.table(
                mentions.withColumn("pattern", F.explode("patterns"))
                .groupBy("pattern", "instance")
                .agg(F.count("*").alias("mentions"), F.min("kind").alias("kind")),
                "links",
            )
            patterns, known = self._bootstrap(
                links, self._telling(links, texts, scratch), scratch
            )
            unknown = mentions.where(F.col("kind") == UNKNOWN_KIND).drop(
                "kind", "patterns"
            )
            # A seed value counts as learned where it fails the format check, e.g. in a longer string.
            learned_round = F.greatest("round", F.lit(1)).alias("round")
            span = F.struct("start", "kind", "end", "confidence", learned_round)
            matches_by_row = balanced_join(unknown, known, ["instance"]).groupBy(
                "number"
            )
            learned = lasting_table(
                matches_by_row.agg(F.collect_list(span).alias("learned")), "learned"
            )
            labelled_patterns = patterns.withColumn(
                "kind", label_at(ENTITY_KINDS, "kind")
            )
            patterns = lasting_table(labelled_patterns, "patterns")
        return PiiFindings(
            rows.join(learned, "number", "left").select("row", _build_spans()), patterns
        )

    def _telling(
        self, links: DataFrame, texts: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return patterns whose context predicts an identifier, with their ``instances`` count."""
        cue = F.xxhash64(F.array_remove(F.split("pattern", " "), SLOT))
        supported = scratch.table(
            links.groupBy("pattern")
            .agg(F.count("*").alias("instances"), F.sum("mentions").alias("mentions"))
            .where(F.col("instances") >= self.min_support)
            .withColumn("cue", cue),
            "supported",
        )
        cues = _extract_cue_hashes(texts)
        if supported.count() <= _MAX_BROADCAST_CUES:
            cues = cues.join(F.broadcast(supported.select("cue")), "cue", "left_semi")
        pattern_counts = supported.join(cues.groupBy("cue").count(), "cue")
        candidate_patterns = pattern_counts.where(
            F.col("mentions") / F.col("count") >= self.min_share
        )
        return scratch.table(
            candidate_patterns.select("pattern", "instances"), "telling"
        )

    def _bootstrap(
        self, links: DataFrame, candidate_patterns: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return trusted patterns and known instances, with ``kind``, ``confidence``, ``round``."""
        edges = balanced_join(
            links.select("pattern", "instance"), candidate_patterns, ["pattern"]
        )
        edges, trusted = scratch.table(edges, "edges"), []
        seeds = links.where(F.col("kind") != UNKNOWN_KIND).groupBy("instance")
        seed_columns = F.lit(1.0).alias("confidence"), F.lit(0).alias("round")
        known = scratch.table(
            seeds.agg(F.min("kind").alias("kind"), *seed_columns), "seeds"
        )
        for round_num in range(1, self.rounds + 1):
            scored = self._confident_patterns(edges, known).withColumn(
                "round", F.lit(round_num)
            )
            for previous_patterns in trusted:
                scored = scored.join(previous_patterns, "pattern", "left_anti")
            trusted.append(scratch.table(scored, "trusted"))
            if trusted[-1].isEmpty():
                break
            new_instances = _score_instances(edges, trusted[-1]).join(
                known, "instance", "left_anti"
            )
            known = known.union(
                scratch.table(
                    new_instances.withColumn("round", F.lit(round_num)), "found"
                )
            )
        return reduce(DataFrame.union, trusted), known

    def _confident_patterns(self, edges: DataFrame, known: DataFrame) -> DataFrame:
        weight = F.round(F.sum("confidence"), _DIGITS).alias("weight")
        confidence = F.round(F.sum("weight") / (F.col("instances") + 1), _DIGITS)
        support = F.sum("support").alias("support")
        return (
            balanced_join(edges, known, ["instance"])
            .groupBy("pattern", "instances", "kind")
            .agg(F.count("*").alias("support"), weight)
            .groupBy("pattern", "instances")
            .agg(support, _select_best_kind("weight"), confidence.alias("confidence"))
            .where(F.col("support") >= self.min_support)
            .where(F.col("confidence") >= self.min_confidence)
        )


def _extract_cue_hashes(texts: DataFrame) -> DataFrame:
    """Return a ``cue`` hash for every unigram and bigram in the texts."""
    words = texts.select(extract_words(F.col("text")).alias("words"))
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = words.select(
        F.inline_outer(F.arrays_zip("words", next_words)).alias("word", "next")
    )
    hashes = F.xxhash64("word"), F.xxhash64("word", F.coalesce("next", F.lit("")))
    return bigrams.select(F.explode(F.array(*hashes)).alias("cue"))


def _select_best_kind(score_col: str) -> Column:
    return F.max_by("kind", F.struct(score_col, -F.col("kind"))).alias("kind")


def _score_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Score instances by noisy-OR, treating the best left and right patterns as independent."""
    is_left = F.col("pattern").endswith(SLOT)
    left, right = (
        F.max(F.when(on_side, F.col("confidence")).otherwise(0))
        for on_side in (is_left, ~is_left)
    )
    confidence = F.round(1 - (1 - left) * (1 - right), _DIGITS).alias("confidence")
    matches = balanced_join(
        edges, patterns.select("pattern", "kind", "confidence"), ["pattern"]
    )
    return matches.groupBy("instance").agg(_select_best_kind("confidence"), confidence)


def _build_spans() -> Column:
    """Combine a row's format-matched ``mentions`` and ``learned`` spans into sorted ``spans``."""

    def to_seed_span(mention: Column) -> Column:
        fields = (mention[name].alias(name) for name in ("start", "kind", "end"))
        return F.struct(
            *fields, F.lit(1.0).alias("confidence"), F.lit(0).alias("round")
        )

    seed_spans = F.transform(
        F.filter("mentions", lambda m: m["kind"] != UNKNOWN_KIND), to_seed_span
    )
    spans = F.sort_array(F.concat(seed_spans, F.coalesce("learned", F.array())))
    labelled = F.transform(
        spans, lambda s: s.withField("kind", label_at(ENTITY_KINDS, s["kind"]))
    )
    return labelled.alias("spans")


def _redact_spans(utf32_text: Column, spans: Column) -> Column:
    """Decode UTF-32 text, replacing each span with its tag.

    Starts and ends are sorted independently, so the n-th end precedes the next start only at a gap
    that no span covers.
    """
    # The decoder strips a leading byte order mark, so prepend one to keep each segment intact.
    bom = F.lit("\N{BYTE ORDER MARK}".encode("utf-32-be"))

    def decode_segment(start: Column, end: Column) -> Column:
        segment_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(bom, segment_bytes), "UTF-32")

    starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    ends = F.array_append(spans["start"], (F.length(utf32_text) / 4).cast("int"))
    tags = F.transform(
        spans["kind"], lambda kind: F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    )
    tagged = F.zip_with(
        F.zip_with(starts, ends, decode_segment),
        tags,
        lambda a, b: F.concat_ws("", a, b),
    )
    return F.array_join(tagged, "")
