"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word seen in any language is scored by its log frequency in each language.
Any other word gets the mean score of its known n-grams, at the longest length that has a match.

Every feature seen in training is kept. Features that exceed the broadcast limit are stored in
tables, which are joined to the words that the broadcast features cannot resolve.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.matrices import from_matrix, to_lists
from tabrisk.llm.arrays import (
    hash_rows,
    downcast_ints,
    segment_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tabrisk.llm.groups import with_prefix_sum
from tabrisk.llm.scratch import Scratch, lasting_table
from tabrisk.llm.sharing import broadcast_model
from tabrisk.llm.texts import (
    EncodedWords,
    code_points,
    hash_strings,
    map_characters,
    split_batches,
    split_words,
    sanitize_text,
)
from tabrisk.operators.joins import balanced_join
from tabrisk.operators.ordering import with_range_slices
from tabrisk.sources.tables import create_local_df

UNDETERMINED = "und"

# An entry takes 17 bytes, so each Python worker holds at most 8.5 MB of the model.
BROADCAST_ENTRIES = 500_000

# Level for whole-word features. Every other level is numbered by its n-gram length.
_WORD_LEVEL = 0

# A feature unseen in a language is treated as this many times rarer than the rarest observable one.
_UNSEEN_PENALTY = 100

_SCORES_SCHEMA = (
    "has_letter boolean, words long, known long, totals array<double>,"
    " waiting array<struct<word: string, uses: long>>"
)


class _FeatureTable(NamedTuple):
    """Lookup table for one level, with one entry per (feature, language), sorted by feature.

    An entry's gain is the feature's log frequency minus that of an unseen feature.
    """

    features: np.ndarray
    language: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """Feature frequencies by level. ``languages`` is sorted by training word count, descending.

    ``levels`` is broadcast. For each level that does not fully fit in it, ``stored`` has a table of
    all that level's features with their ``gains`` by language.
    """

    languages: list[str]
    levels: dict[int, _FeatureTable]
    stored: dict[int, DataFrame]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` per row, based only on its full ``text``.

        The score is the best language's posterior probability times the fraction of words with any
        known feature, so text in an unknown script scores 0. Ties are broken by highest training
        word count, then by language name. Text that is null, empty or has no letters gets ``und``
        with score 0, as does all text if the model has no languages. A long text needs about twelve
        times its size in memory. Rows are scored independently, including null ids and duplicates.
        Empty input returns no rows; other columns are ignored.
        """
        return self._judged(docs, F.struct("doc_id")).select("row.doc_id", "verdict.*")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep rows identified with at least ``min_score``, setting ``lang`` to the prediction.

        A model with no languages has no basis for rejecting text, so it returns every row that
        contains a letter unchanged.
        """
        if not self.languages:
            return docs.where(F.col("text").rlike(r"\pL"))
        if "lang" not in docs.columns:
            docs = docs.withColumn("lang", F.lit(None).cast("string"))
        digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
        language = F.col("verdict.lang_pred")
        score = F.col("verdict.score")
        detected_lang = F.when(
            (language != UNDETERMINED) & (score >= min_score), language
        )
        # Join back only predictions that update or drop a row. If there are few, broadcasting them
        # avoids shuffling the texts.
        changes = lasting_table(
            self._judged(docs, F.struct(digest, "lang"))
            .select("row.*", detected_lang.alias("found"))
            .where("(found = lang) is not true")
            .groupBy("digest")
            .agg(F.struct(F.max("found").alias("lang")).alias("change")),
            "changes",
        )
        rows = docs.select(F.struct("*").alias("row"), digest)
        if changes.count() <= BROADCAST_ENTRIES:
            rows = rows.join(F.broadcast(changes), "digest", "left")
        else:
            rows = balanced_join(rows, changes, ["digest"], "left")
        row = (
            F.col("row")
            .withField("lang", F.coalesce("change.lang", "row.lang"))
            .alias("row")
        )
        return (
            rows.where("change is null or change.lang is not null")
            .select(row)
            .select("row.*")
        )

    def _judged(self, docs: DataFrame, row: Column) -> DataFrame:
        names = self.languages or [UNDETERMINED]
        # Broadcast each level separately to avoid holding a serialized copy of the whole model.
        broadcasts = {
            level: broadcast_model(docs.sparkSession, table)
            for level, table in self.levels.items()
        }

        @F.arrow_udf(_SCORES_SCHEMA)
        def score_udf(texts: pa.Array) -> pa.Array:
            levels = {level: broadcast.value for level, broadcast in broadcasts.items()}
            chunks = split_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [_score_texts(chunk["text"], len(names), levels) for chunk in chunks]
            )

        # Nondeterministic so that Spark does not run it once for a filter and again for the result.
        scores_col = score_udf.asNondeterministic()(sanitize_text()).alias("tally")
        rows = docs.select(row.alias("row"), scores_col).select("row", "tally.*")
        if self.stored:
            rows_with_id = rows.withColumn("number", F.monotonically_increasing_id())
            rows = lasting_table(rows_with_id, "tallies")
            for broadcast in broadcasts.values():
                broadcast.unpersist()
            rows = self._with_stored_gains(rows)
        return rows.select("row", _predict_language(names).alias("verdict"))

    def _with_stored_gains(self, rows: DataFrame) -> DataFrame:
        """Add the stored gains of each row's unresolved (``waiting``) words to its totals."""
        num_languages = len(self.languages)
        unresolved = rows.select("number", F.inline("waiting"))
        # Use a hash as the join key to avoid repeating the word alongside each of its n-grams.
        unresolved = unresolved.withColumn("key", F.xxhash64("word"))
        sums = F.array(
            *(F.sum(F.col("gains")[i] * F.col("uses")) for i in range(num_languages))
        )
        with Scratch(rows.sparkSession, "words") as scratch:
            words = unresolved.select("word", "key").distinct()
            gains = _lookup_stored_gains(words, num_languages, self.stored, scratch)
            by_row = balanced_join(unresolved.drop("word"), gains, ["key"]).groupBy(
                "number"
            )
            hits = F.sum("uses").alias("hits")
            row_gains = lasting_table(by_row.agg(sums.alias("sums"), hits), "sums")
        totals = F.zip_with("totals", "sums", lambda total, gain: total + gain)
        known_count = F.col("known") + F.coalesce("hits", F.lit(0))
        joined = rows.drop("waiting").join(row_gains, "number", "left")
        return joined.withColumns(
            {"totals": F.coalesce(totals, "totals"), "known": known_count}
        )


def fit_language_identifier(
    docs: DataFrame, max_ngram_length: int = 5, max_entries: int = BROADCAST_ENTRIES
) -> LanguageIdentifier:
    """Fit an identifier on the words and n-grams of rows with a ``lang``, ignoring null texts.

    Words are lowercased runs of letters and marks. All features are kept. At most ``max_entries``
    entries are broadcast, which bounds memory without affecting predictions; the rest stay in
    shared storage until the application ends.
    """

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _group_by_language(batches):
            for level in range(max_ngram_length + 1):
                word_idx, features = _extract_features(rows["word"], level)
                codes, distinct = pd.factorize(features)
                counts = np.bincount(codes, rows["count"].to_numpy()[word_idx]).astype(
                    np.int64
                )
                levels = np.full(len(counts), level, np.int32)
                yield _build_language_batch(
                    lang, level=levels, feature=distinct, count=counts
                )

    labelled = docs.select("lang", sanitize_text()).where(F.col("lang").isNotNull())
    with Scratch(docs.sparkSession, "languages") as scratch:
        counts = scratch.table(
            labelled.mapInArrow(_count_words, "lang string, word string, count long")
            .groupBy("lang", "word")
            .agg(F.sum("count").alias("count"))
            .mapInArrow(
                count_features, "lang string, level int, feature long, count long"
            )
            .groupBy("lang", "level", "feature")
            .agg(F.sum("count").alias("count")),
            "counts",
        )
        aggs = F.sum("count").alias("total"), F.count("*").alias("size")
        totals = scratch.table(
            counts.groupBy("lang", "level").agg(*aggs).coalesce(1), "totals"
        )
        return _build_identifier(counts, totals, max_entries, scratch)


def _build_identifier(
    counts: DataFrame, totals: DataFrame, max_entries: int, scratch: Scratch
) -> LanguageIdentifier:
    summary = totals.toArrow().to_pandas()
    word_totals = summary[summary["level"] == _WORD_LEVEL]
    languages = word_totals.sort_values(["total", "lang"], ascending=[False, True])[
        "lang"
    ].tolist()
    unseen_frequency = 1 / (_UNSEEN_PENALTY * max(summary["total"], default=1))
    gain = F.log(F.col("count") / F.col("total") / unseen_frequency).alias("gain")
    language_ids = create_local_df(
        counts.sparkSession, enumerate(languages), "language int, lang string"
    )
    entries = counts.join(totals.join(language_ids, "lang"), ["lang", "level"])
    entries = entries.select("level", "feature", "language", gain)

    sizes = summary.groupby("level")["size"].sum().to_dict()
    levels, stored, budget = {}, {}, max_entries
    for level in _backoff_order(sizes):
        level_entries = entries.where(F.col("level") == level).drop("level")
        budget = budget - sizes[level]
        if budget >= 0:
            levels[level] = _build_feature_table(level_entries.toArrow())
            continue
        gains = F.map_from_entries(F.collect_list(F.struct("language", "gain"))).alias(
            "gains"
        )
        stored[level] = lasting_table(
            level_entries.groupBy("feature").agg(gains), "features"
        )
        # Only the word level can be partially broadcast: a word needs just its own entries, but a
        # mean over n-grams needs their whole level.
        if level == _WORD_LEVEL:
            levels[level] = _build_feature_table(
                _select_top_features(stored[level], max_entries, scratch)
            )
    pa.default_memory_pool().release_unused()
    return LanguageIdentifier(languages, levels, stored)


def _backoff_order(levels: Iterable[int]) -> list[int]:
    return sorted(
        levels, key=lambda level: -math.inf if level == _WORD_LEVEL else -level
    )


def _select_top_features(
    features: DataFrame, max_entries: int, scratch: Scratch
) -> pa.Table:
    """Return the entries of the most frequent features that fit entirely in ``max_entries``."""
    order_by = [F.array_max(F.map_values("gains")).desc(), "feature"]
    num_entries = F.size("gains")
    sliced = scratch.table(with_range_slices(features, [], order_by), "sliced")
    top_features = with_prefix_sum(sliced, "ahead", num_entries, [], order_by).where(
        F.col("ahead") + num_entries <= max_entries
    )
    return top_features.select(
        "feature", F.explode("gains").alias("language", "gain")
    ).toArrow()


def _build_feature_table(entries: pa.Table) -> _FeatureTable:
    order = np.argsort(entries["feature"].to_numpy())
    features, language, gain = (column.to_numpy()[order] for column in entries.columns)
    return _FeatureTable(features, downcast_ints(language), gain)


def _normalize_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _words(texts: pa.Array) -> EncodedWords:
    return split_words(map_characters(texts, _normalize_character))


def _extract_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. Words are padded with spaces for levels above 1."""
    if level == _WORD_LEVEL:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    chars, lengths = code_points(words)
    if level > 1:
        boundaries = np.repeat(segment_offsets(lengths), 2)[1:-1]
        chars, lengths = np.insert(chars, boundaries, ord(" ")), lengths + 2
    counts = np.maximum(lengths - level + 1, 0)
    starts = concat_ranges(segment_offsets(lengths)[:-1], counts)
    hashes = hash_rows([chars[starts + offset] for offset in range(level)])
    return segment_ids(counts), hashes.view(np.int64)


def _group_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _build_language_batch(lang: pa.Scalar, **columns) -> pa.RecordBatch:
    return pa.record_batch({"lang": pa.repeat(lang, len(columns["count"])), **columns})


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _group_by_language(batches):
        for chunk in split_batches([rows]):
            words = _words(chunk["text"])
            counts = np.bincount(words.codes)
            nonzero_idx = np.flatnonzero(counts)
            yield _build_language_batch(
                lang, word=words.distinct.take(nonzero_idx), count=counts[nonzero_idx]
            )


def _compute_word_gains(
    words: pa.Array, num_languages: int, levels: dict[int, _FeatureTable]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's gain per language, and a mask of the words matched at any level."""
    gains = np.zeros((num_languages, len(words)))
    is_known = np.zeros(len(words), bool)
    for level in _backoff_order(levels):
        table = levels[level]
        unresolved = np.flatnonzero(~is_known)
        word_idx, features = _extract_features(words.take(unresolved), level)
        starts = np.searchsorted(table.features, features)
        counts = np.searchsorted(table.features, features, "right") - starts
        entry_idx = concat_ranges(starts, counts)
        flat_idx = table.language[entry_idx].astype(np.int64) * len(
            unresolved
        ) + np.repeat(word_idx, counts)
        sums = np.bincount(
            flat_idx, table.gain[entry_idx], num_languages * len(unresolved)
        )
        hits = np.bincount(word_idx[counts > 0], minlength=len(unresolved))
        gains[:, unresolved] = sums.reshape(
            num_languages, len(unresolved)
        ) / np.maximum(hits, 1)
        is_known[unresolved] = hits > 0
    return gains, is_known


def _lookup_stored_gains(
    words: DataFrame, num_languages: int, stored: dict[int, DataFrame], scratch: Scratch
) -> DataFrame:
    """Return each matched word's ``key`` and its ``gains`` from the first matching stored level."""
    gains = (
        F.try_element_at("gains", F.lit(language)) for language in range(num_languages)
    )
    means = F.array(*(F.avg(F.coalesce(gain, F.lit(0.0))) for gain in gains)).alias(
        "gains"
    )
    matched_dfs = []
    for level in _backoff_order(stored):
        words = scratch.table(words, "waiting")
        if matched_dfs and words.isEmpty():
            break
        features = words.mapInArrow(
            partial(_explode_features, level), "key long, feature long"
        )
        by_word = balanced_join(features, stored[level], ["feature"]).groupBy("key")
        matched_dfs.append(scratch.table(by_word.agg(means), "gains"))
        words = words.join(matched_dfs[-1], "key", "left_anti")
    return reduce(DataFrame.union, matched_dfs)


def _explode_features(
    level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "word"):
        word_idx, features = _extract_features(batch["word"], level)
        yield pa.record_batch({"key": batch["key"].take(word_idx), "feature": features})


def _score_texts(
    texts: pa.Array, num_languages: int, levels: dict[int, _FeatureTable]
) -> pa.Array:
    """Return each text's total gain per language, and its words with no match in ``levels``."""
    words = _words(texts)
    gains, is_known = _compute_word_gains(words.distinct, num_languages, levels)
    totals = np.column_stack(
        [segment_sums(lang_gains[words.codes], words.per_text) for lang_gains in gains]
    )
    is_resolved = is_known[words.codes]
    known_counts = segment_sums(is_resolved, words.per_text)
    packed_keys = (segment_ids(words.per_text - known_counts) << 32) + words.codes[
        ~is_resolved
    ]
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    unresolved = pa.record_batch(
        {"word": words.distinct.take(packed_keys & 0xFFFFFFFF), "uses": counts}
    )
    columns = {
        "has_letter": pc.match_substring_regex(texts, r"\pL"),
        "words": words.per_text,
        "known": known_counts,
        "totals": from_matrix(totals),
        "waiting": to_lists(
            unresolved.to_struct_array(),
            np.bincount(packed_keys >> 32, None, len(texts)),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _predict_language(names: list[str]) -> Column:
    """Build a struct of ``lang_pred`` and ``score`` from the ``_SCORES_SCHEMA`` columns."""
    has_letter = F.col("has_letter")
    max_total = F.array_max("totals")
    best_lang = F.lit(names)[F.array_position("totals", max_total) - 1]
    normalizer = F.aggregate(
        "totals", F.lit(0.0), lambda acc, total: acc + F.exp(total - max_total)
    )
    coverage = F.col("known") / F.greatest("words", F.lit(1))
    return F.struct(
        F.when(has_letter, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letter, coverage / normalizer).otherwise(0.0).alias("score"),
    )
