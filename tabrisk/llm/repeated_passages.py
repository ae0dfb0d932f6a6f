"""Exact substring deduplication using distributed difference-cover suffix sorting.

A *window* is the first ``min_bytes`` bytes of a suffix. The sort only needs to group equal windows,
so a suffix is dropped as soon as its window is known to be unique. This avoids materializing a
suffix array for the whole corpus, which would be many times the size of the corpus itself.

1. Suffixes sampled by a difference cover are hashed recursively in triples, and the hashes are
   sorted across the cluster. Equal windows contain equal hashes, so a window without a duplicate
   hash is unique.
2. The remaining suffixes are bucketed by minimizer: the minimum hash over the short substrings
   (*anchors*) of their window. Equal windows share a bucket. So do most adjacent windows, which
   are shuffled together as one *run* of text.
3. Identical runs are deduplicated and counted. A suffix array is built over each bucket's distinct
   runs: sort sampled triples, recurse on their ranks, and merge in the other suffixes. Adjacent
   windows are then compared byte for byte.

If a bucket is too large for one task, its runs repeat steps 2 and 3 with longer anchors, which
fewer windows share. The recursion ends when the anchor is the whole window, at which point a bucket
holds a single deduplicated run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.matrices import to_lists
from tabrisk.llm.arrays import (
    chunk_by_weight,
    hash_rows,
    segment_offsets,
    is_run_start,
    segment_ids,
    concat_ranges,
    find_runs,
    segment_sums,
)
from tabrisk.llm.difference_cover import (
    WORD_BYTES,
    DifferenceCoverSample,
    hash_prefixes,
    find_repeated_windows,
)
from tabrisk.llm.groups import (
    explode_salts,
    deduplicate_by_key,
    compute_salt,
    collect_salt_mask,
    with_group_aggregates,
)
from tabrisk.llm.scratch import Scratch, lasting_table
from tabrisk.llm.texts import (
    byte_lengths,
    to_byte_buffer,
    split_batches,
    rebatch_by_key,
)
from tabrisk.llm.ties import HashedItems, find_duplicate_hashes
from tabrisk.operators.joins import never_broadcast

MIN_BYTES = 400
BUCKET_BYTES = 1 << 20

# Fifty words plus spaces exceed this length, even at an average of only three letters per word.
PASSAGE_BYTES = 200

_ANCHOR_WORDS = 3
_WINDOWS_PER_RUN = 4096

# Each bucket split lengthens the anchors, reducing the number per window by this factor.
_ANCHOR_REDUCTION_FACTOR = 8

# Byte-level processing needs on the order of 100 bytes per input byte and is fastest in CPU cache.
_BYTES_PER_SORT = 1 << 16
_BYTES_PER_SPLIT = 1 << 19

_RUNS_SCHEMA = "owner long, start int, bucket long, digest binary, text binary"
_MATCHES_SCHEMA = "run_id long, starts array<int>, ends array<int>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove repeated byte sequences from each document.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``) and ``kept`` bytes.

    A byte of the UTF-8 ``text`` is removed if it lies in a window of ``min_bytes`` bytes that also
    occurs at another position, in the same or another document, overlapping or not. All occurrences
    are removed, including the first. Matches never cross document boundaries. ``bucket_bytes``
    limits memory per task and does not affect the result.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts
    are searched in full. Rows with a null id are dropped. The rest are deduplicated by id, so rows
    that share an id do not match each other. Empty input returns no rows, and other columns are
    ignored.
    """
    unique_docs = deduplicate_by_key(docs, "doc_id").select("doc_id", "text")
    return _with_spans(unique_docs, min_bytes, bucket_bytes).select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        F.array_join(_extract_retained_segments(), "").cast("binary").alias("kept"),
    )


def deduplicate_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``docs`` with the passages found by :func:`remove_repeats` removed from ``text``.

    A character is removed entirely if any of its bytes is removed. ``n_chars`` is updated if the
    column exists. Rows reduced to whitespace are dropped; rows without repeats are unchanged.
    """
    replacement = F.lit("\N{REPLACEMENT CHARACTER}")

    def trim_partial_characters(segment: Column) -> Column:
        return F.coalesce(
            F.try_validate_utf8(segment),
            F.btrim(F.make_valid_utf8(segment), replacement),
        )

    row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.size("spans") == 0
    cleaned = F.when(is_unchanged, F.array("row")).when(
        F.col("kept").rlike(r"\S"), F.array(row)
    )
    return (
        _with_spans(deduplicate_by_key(docs, "doc_id"), min_bytes, BUCKET_BYTES)
        .withColumn(
            "kept",
            F.array_join(
                F.transform(_extract_retained_segments(), trim_partial_characters), ""
            ),
        )
        .select(F.inline(cleaned))
    )


def find_long_passages(
    docs: DataFrame, words: int = 50, min_bytes: int = PASSAGE_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``passages``, the repeated spans with more than ``words`` words.

    Documents with no such span are omitted. See :func:`remove_repeats` for how spans are defined
    and how null or duplicate input is handled.
    """

    def is_long(span: Column) -> Column:
        passage = F.substring("bytes", span.start + 1, span.end - span.start).cast(
            "string"
        )
        return F.regexp_count(F.make_valid_utf8(passage), F.lit(r"\S+")) > words

    unique_docs = deduplicate_by_key(docs, "doc_id").select("doc_id", "text")
    docs_with_spans = _with_spans(unique_docs, min_bytes, BUCKET_BYTES)
    passages = docs_with_spans.select(
        "doc_id", F.filter("spans", is_long).alias("passages")
    )
    return lasting_table(passages, "passages").where(F.size("passages") > 0)


def _with_spans(docs: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return each ``doc_id`` with its original ``row``, text ``bytes`` and repeated ``spans``."""
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    texts = rows.select("doc_id", text_bytes.alias("text")).where(
        F.length("text") >= length
    )
    spans = _find_repeated_spans(texts, length, bucket_bytes)
    return rows.join(never_broadcast(spans), "doc_id", "left").withColumns(
        {"bytes": text_bytes, "spans": F.coalesce("spans", F.array())}
    )


def _extract_retained_segments() -> Column:
    """Return the segments of ``bytes`` outside ``spans``, as strings that may be invalid UTF-8."""
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.length("bytes"))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )


def _find_repeated_spans(texts: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    sample = DifferenceCoverSample.for_repeats_of(length)
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    expected_samples = total_bytes * len(sample.residues) // sample.period
    duplicates = find_duplicate_hashes(
        texts, partial(_hash_sampled_prefixes, sample), expected_samples
    ).toDF("doc_id", "tied")

    anchors = length - _min_anchor_words(length) * WORD_BYTES + 1
    runs = texts.join(duplicates, "doc_id").mapInArrow(
        partial(_split_texts_into_runs, sample, length, anchors), _RUNS_SCHEMA
    )
    with Scratch(texts.sparkSession, "passages") as scratch:
        span_bounds = _BucketSorter(length, anchors, bucket_bytes, scratch).stretches(
            runs
        )
        spans = span_bounds.select("owner", F.arrays_zip("start", "end")).toDF(
            "doc_id", "spans"
        )
        return lasting_table(spans, "spans")


@dataclass(frozen=True)
class _BucketSorter:
    """Finds repeated ``length``-byte windows, bucketed by the minimum of ``anchors`` hashes."""

    length: int
    anchors: int
    bucket_bytes: int
    scratch: Scratch

    def stretches(self, runs: DataFrame) -> DataFrame:
        """Return the ``start`` and ``end`` offsets of the repeated spans for each ``owner``.

        ``runs`` must match ``_RUNS_SCHEMA``.
        """
        occurrences = self.scratch.table(runs, "occurrences").withColumn(
            "salt", compute_salt("owner")
        )
        by_run = occurrences.groupBy("digest", "bucket", "text")
        run_counts = by_run.agg(F.count("*").alias("count"), collect_salt_mask())
        distinct_runs = run_counts.withColumn("run_id", F.monotonically_increasing_id())
        matches = self._matches(self.scratch.table(distinct_runs, "runs"))

        def collect_owner_offsets(column: str) -> Column:
            shifted = F.transform(column, lambda offset: offset + F.col("start"))
            return F.sort_array(F.flatten(F.collect_list(shifted))).alias(column)

        return (
            occurrences.join(matches.select("*", explode_salts()), ["digest", "salt"])
            .groupBy("owner")
            .agg(collect_owner_offsets("starts"), collect_owner_offsets("ends"))
            .select("owner", *_merged())
        )

    def _matches(self, runs: DataFrame) -> DataFrame:
        """Return the ``starts`` and ``ends`` of each run's repeated spans, keyed by ``digest``."""
        oversized_ids = self._crowded(runs)
        if oversized_ids.isEmpty():
            matches = self._sorted(runs)
        else:
            regular_matches = self._sorted(
                runs.join(oversized_ids, "run_id", "left_anti")
            )
            matches = regular_matches.union(
                self._split(runs.join(oversized_ids, "run_id", "left_semi"))
            )
        singleton_matches = runs.where("count = 1").join(matches, "run_id")
        duplicate_runs = runs.where("count > 1")
        return singleton_matches.select("digest", "salts", "starts", "ends").union(
            duplicate_runs.selectExpr(
                "digest", "salts", "array(0)", "array(length(text))"
            )
        )

    def _crowded(self, runs: DataFrame) -> DataFrame:
        """Return the ``run_id`` of each run in an oversized bucket that can still be split."""
        if self.anchors == 1:
            return runs.select("run_id").limit(0)
        sizes = runs.select("run_id", "bucket", F.length("text").alias("size"))
        is_oversized = f"load > {self.bucket_bytes}"
        oversized = with_group_aggregates(
            sizes, "bucket", "run_id", is_oversized, load=F.sum("size")
        )
        return self.scratch.table(oversized.select("run_id"), "crowded")

    def _sorted(self, runs: DataFrame) -> DataFrame:
        return (
            runs.select("run_id", "bucket", "text")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(partial(_sort_buckets, self.length), _MATCHES_SCHEMA)
        )

    def _split(self, runs: DataFrame) -> DataFrame:
        """Recursively split oversized buckets and return their ``_MATCHES_SCHEMA`` rows."""
        child_sorter = replace(
            self, anchors=max(1, self.anchors // _ANCHOR_REDUCTION_FACTOR)
        )
        subruns = runs.select("run_id", "bucket", "text").mapInArrow(
            partial(_rebucket_runs, self.length, child_sorter.anchors), _RUNS_SCHEMA
        )
        return self.scratch.table(child_sorter.stretches(subruns), "split")


def _merged() -> tuple[Column, Column]:
    """Merge adjacent or overlapping spans, given their sorted ``starts`` and ``ends``."""

    def is_gap(end: Column, start: Column) -> Column:
        return F.coalesce(end < start, F.lit(True))

    starts = F.filter("starts", lambda start, i: is_gap(F.get("ends", i - 1), start))
    ends = F.filter("ends", lambda end, i: is_gap(end, F.get("starts", i + 1)))
    return starts.alias("start"), ends.alias("end")


def _hash_sampled_prefixes(
    sample: DifferenceCoverSample, batches: Iterable[pa.RecordBatch]
) -> Iterator[HashedItems]:
    for batch in split_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        text_idx, positions = sample.positions(np.diff(offsets))
        hashes = hash_prefixes(data, offsets[text_idx] + positions, sample.depth)
        yield HashedItems(
            batch["doc_id"].to_numpy()[text_idx], positions.astype(np.int32), hashes
        )


def _split_texts_into_runs(
    sample: DifferenceCoverSample,
    length: int,
    anchors: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group windows that start within one period before a ``tied`` offset into same-bucket runs."""
    for batch in split_batches(batches, limit=_BYTES_PER_SPLIT):
        data, offsets = to_byte_buffer(batch["text"])
        text_idx, starts, count = _find_candidate_windows(
            batch["tied"], offsets, sample.period, length
        )
        for chunk in chunk_by_weight(count + length - 1, _BYTES_PER_SPLIT):
            owner_idx = text_idx[chunk]
            ranges = (starts[chunk], count[chunk])
            buckets = _compute_minimizers(data, *ranges, length, anchors)
            yield _runs(
                batch["doc_id"].take(owner_idx),
                offsets[owner_idx],
                data,
                *ranges,
                buckets,
                length,
            )


def _rebucket_runs(
    length: int, anchors: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup all windows of each run into shorter runs, in sub-buckets of the original bucket."""
    # Fewer anchors produce shorter runs, so each byte is duplicated across more of them.
    for batch in split_batches(batches, limit=_BYTES_PER_SORT):
        data, offsets = to_byte_buffer(batch["text"])
        starts = offsets[:-1]
        count = np.diff(offsets) - length + 1
        parent_buckets = np.repeat(batch["bucket"].to_numpy().view(np.uint64), count)
        buckets = hash_rows(
            [parent_buckets, _compute_minimizers(data, starts, count, length, anchors)]
        )
        yield _runs(
            batch["run_id"], starts, data, starts, count, buckets, length, anchors
        )


def _runs(
    owners: pa.Array,
    owner_offsets: np.ndarray,
    data: np.ndarray,
    starts: np.ndarray,
    count: np.ndarray,
    buckets: np.ndarray,
    length: int,
    max_windows: int = _WINDOWS_PER_RUN,
) -> pa.RecordBatch:
    """Build ``_RUNS_SCHEMA`` rows from window ranges in texts that start at ``owner_offsets``."""
    range_idx = segment_ids(count)
    window_offsets = concat_ranges(0, count)
    run_starts, window_counts = find_runs(range_idx, buckets)
    _, run_starts, window_counts = _split_ranges(max_windows, run_starts, window_counts)
    range_idx, byte_starts = (
        range_idx[run_starts],
        starts[range_idx[run_starts]] + window_offsets[run_starts],
    )
    buffer = data.data
    bounds = zip(
        byte_starts.tolist(), (byte_starts + window_counts + length - 1).tolist()
    )
    runs = [bytes(buffer[start:end]) for start, end in bounds]
    columns = {
        "owner": owners.take(range_idx),
        "start": (byte_starts - owner_offsets[range_idx]).astype(np.int32),
        "bucket": buckets[run_starts].view(np.int64),
        "digest": pa.array(map(xxhash.xxh3_128_digest, runs), pa.binary()),
        "text": pa.array(runs, pa.binary()),
    }
    return pa.record_batch(columns)


def _split_ranges(
    limit: int, starts: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of up to ``limit``; return their range indices, starts and sizes."""
    chunk_counts = -(-count // limit)
    range_idx = segment_ids(chunk_counts)
    offsets = concat_ranges(0, chunk_counts) * limit
    return (
        range_idx,
        starts[range_idx] + offsets,
        np.minimum(count[range_idx] - offsets, limit),
    )


def _find_candidate_windows(
    duplicate_offsets: pa.ListArray, offsets: np.ndarray, period: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ranges of windows that start within one period before a duplicate hash.

    Returns each range's text index, start position and window count. Long ranges are split to
    bound the memory used by byte-level processing.
    """
    text_idx = segment_ids(duplicate_offsets.value_lengths().to_numpy())
    positions = np.sort(offsets[text_idx] + duplicate_offsets.flatten().to_numpy())
    first = np.maximum(positions - period + 1, offsets[text_idx])
    last = np.minimum(positions, offsets[text_idx + 1] - length)
    text_idx, first, last = (
        column[first <= last] for column in (text_idx, first, last)
    )
    is_start = is_run_start(text_idx)
    is_start[1:] |= first[1:] > last[:-1] + 1
    count = last[np.roll(is_start, -1)] - first[is_start] + 1
    range_idx, first, count = _split_ranges(_BYTES_PER_SPLIT, first[is_start], count)
    return text_idx[is_start][range_idx], first, count


def _min_anchor_words(length: int) -> int:
    """Return the minimum anchor length for a window, in machine words."""
    return min(_ANCHOR_WORDS, length // (2 * WORD_BYTES))


def _compute_minimizers(
    data: np.ndarray, starts: np.ndarray, count: np.ndarray, length: int, anchors: int
) -> np.ndarray:
    """Return each window's minimum hash over its ``anchors`` equal-length substrings."""
    range_sizes = count + length - 1
    anchor_words = _min_anchor_words(length)
    padding = np.zeros((anchor_words + 1) * WORD_BYTES, np.uint8)
    padded = np.concatenate([data[concat_ranges(starts, range_sizes)], padding])
    total_bytes = range_sizes.sum()
    words = np.ndarray(len(padded) - WORD_BYTES, "<u8", padded, strides=1).copy()
    hashes = hash_rows(
        [words[i * WORD_BYTES :][:total_bytes] for i in range(anchor_words)]
    )
    covered = anchor_words * WORD_BYTES
    while step := min(covered, length - anchors + 1 - covered):
        hashes = hash_rows([hashes[:-step], hashes[step:]])
        covered = covered + step
    covered = 1
    while step := min(covered, anchors - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes[concat_ranges(segment_offsets(range_sizes)[:-1], count)]


def _sort_buckets(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``_MATCHES_SCHEMA`` rows for runs ordered by bucket, sorting small buckets together."""
    for batch in rebatch_by_key(batches, "bucket"):
        bucket_starts, run_counts = find_runs(batch["bucket"].to_numpy())
        bucket_sizes = segment_sums(byte_lengths(batch["text"]), run_counts)
        chunks = (
            batch.slice(bucket_starts[buckets.start], run_counts[buckets].sum())
            for buckets in chunk_by_weight(bucket_sizes, _BYTES_PER_SORT)
        )
        yield pa.concat_batches([_find_matches(runs, length) for runs in chunks])


def _find_matches(runs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(runs["text"])
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    boundaries = np.flatnonzero(
        np.diff(find_repeated_windows(data, is_window, length), prepend=False)
    )
    run_idx = np.searchsorted(offsets, boundaries[::2], "right") - 1
    first_match, match_counts = find_runs(run_idx)

    def to_run_offsets(positions: np.ndarray) -> pa.Array:
        return to_lists(
            pa.array(positions - offsets[run_idx], pa.int32()), match_counts
        )

    columns = {
        "run_id": runs["run_id"].take(run_idx[first_match]),
        "starts": to_run_offsets(boundaries[::2]),
        "ends": to_run_offsets(boundaries[1::2] + length - 1),
    }
    return pa.record_batch(columns)
