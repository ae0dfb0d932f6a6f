"""Hash-partitioned word and n-gram tables, with distributed lookups from text blocks.

A table has one row per shard, which holds the shard's sorted columns. Text is processed in blocks
of a few megabytes. Words and n-grams are deduplicated within each block to limit skew: the most
frequent n-gram puts no more load on its shard than any other that appears in every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.matrices import to_lists
from tabrisk.llm.arrays import (
    mix64,
    downcast_ints,
    segment_offsets,
    is_run_start,
    segment_sums,
    argsort_ints,
)
from tabrisk.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    Route,
    cogroup_by_destination,
    cogroup_in_passes,
    pack,
    receive,
    receive_replies,
    unpack,
)
from tabrisk.llm.scratch import Scratch
from tabrisk.llm.texts import hash_strings, split_batches, split_words

# Special tokens, reserved in both block-local codes and vocabulary ids. ABSENT pads the oldest
# positions of an n-gram that is shorter than the table's order.
ABSENT, START, END, UNKNOWN = range(4)
_FIRST_WORD_ID = 4

# A prime larger than most word ids, so that polynomial hash collisions are rare.
_SHARDING_BASE = 1_000_000_007

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, tokens long, distinct_words long, codes binary, words binary"
)


def shard_of(keys: Columns, shards: int) -> np.ndarray:
    key_hash = keys[0].astype(np.int64)
    for column in keys[1:]:
        key_hash *= _SHARDING_BASE
        key_hash += column
    return downcast_ints((mix64(key_hash) >> 32) * shards >> 32)


def ngram_shard_of(ngrams: Columns, shards: int) -> np.ndarray:
    """Return each n-gram's shard. Shards cycle through lengths, so they can be pruned by length."""
    order = len(ngrams)
    shard_group = shard_of(ngrams, shards // order).astype(np.int64)
    return downcast_ints(shard_group * order + ngram_lengths(ngrams) - 1)


def _encode_sort_keys(columns: Columns) -> np.ndarray:
    """Encode each row of non-negative columns as a single order-preserving integer."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 1 << 63:
            _, key = _factorize(key)
        key *= radix
        key += column
    return key


def distinct_rows(columns: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of non-negative columns, and the inverse indices."""
    unique_indices, inverse = _factorize(_encode_sort_keys(columns))
    return [column[unique_indices] for column in columns], inverse


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in key order, and the inverse indices."""
    if (max_key := keys.max(initial=0)) < len(keys):
        row_by_key = np.full(max_key + 1, -1)
        row_by_key[keys] = np.arange(len(keys))
        return row_by_key[row_by_key >= 0], (np.cumsum(row_by_key >= 0) - 1).take(keys)
    order = argsort_ints(keys, stable=False)
    is_first = is_run_start(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = is_first.cumsum() - 1
    return order[is_first], inverse


def sum_by_key(
    keys: Columns, values: Columns
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the sorted distinct keys and the sums of their integer values."""
    sort_keys = _encode_sort_keys(keys)
    order = argsort_ints(sort_keys, stable=False)
    run_ends = np.flatnonzero(np.roll(is_run_start(sort_keys[order]), -1))
    sums = [
        np.diff(column[order].cumsum(dtype=np.int64)[run_ends], prepend=0)
        for column in values
    ]
    return [column[order[run_ends]] for column in keys], sums


def find_rows(keys: Columns, lookup_keys: Columns) -> np.ndarray:
    """Return the index of each lookup key in the sorted, distinct ``keys``, or -1 if missing."""
    num_rows = len(keys[0])
    if not num_rows:
        return np.full(len(lookup_keys[0]), -1)
    sorted_keys = keys[0].astype(np.int64)
    probe_keys = lookup_keys[0].astype(np.int64)
    for key_column, lookup_column in zip(keys[1:], lookup_keys[1:]):
        radix = int(max(key_column.max(), lookup_column.max(initial=0))) + 1
        if (int(probe_keys.max(initial=sorted_keys[-1])) + 1) * radix >= 1 << 63:
            # Avoid int64 overflow by replacing each key prefix with the index of its first row.
            first_rows = np.maximum.accumulate(
                is_run_start(sorted_keys) * np.arange(num_rows)
            )
            sorted_keys, probe_keys = first_rows, _lookup_indices(
                sorted_keys, probe_keys
            )
        sorted_keys = sorted_keys * radix + key_column
        probe_keys = probe_keys * radix + lookup_column
    return _lookup_indices(sorted_keys, probe_keys)


def _lookup_indices(sorted_keys: np.ndarray, probe_keys: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_keys, probe_keys)
    indices[sorted_keys.take(indices, mode="clip") != probe_keys] = -1
    return indices


@dataclass(frozen=True)
class ShardedTable:
    """A materialized table of ``destination`` (shard id) and ``entries`` (keys, then values).

    Extra columns hold more packed values in the same order as the entries, possibly in separate
    rows. This allows adding values without rewriting the keys. Missing values default to zero.
    """

    rows: DataFrame
    shards: int
    values: int
    sharding: Callable[[Columns, int], np.ndarray] = shard_of

    def look_up(
        self,
        requesters: DataFrame,
        key_fn: Callable[[pa.RecordBatch], Columns],
        keys: int,
        keys_per_task: int,
        scratch: Scratch,
        num_passes: int = 1,
    ) -> DataFrame:
        """Look up the keys of each row of ``requesters`` and return the reply messages.

        ``requesters`` must be materialized. Missing keys get zeros. ``keys`` is the approximate
        total number of keys requested; above ``keys_per_task`` per shard, shards are replicated
        across tasks. Shards are processed in ``num_passes`` sequential passes, and the replies are
        stored in ``scratch``. Decode them with :func:`gather_lookup_results`.
        """
        request_route = Route(self.shards)
        reply_route = Route(requesters.count())
        num_values = self.values
        packed_cols = self.rows.drop("destination").columns
        sharding = self.sharding

        def send_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for requester in iter_rows(batches):
                lookup_keys = key_fn(requester)
                origin = requester["destination"][0].as_py()
                yield request_route.send(
                    origin,
                    sharding(lookup_keys, request_route.destinations),
                    lookup_keys,
                )

        def handle_requests(shard: int, group: pa.Table) -> pa.RecordBatch:
            if group["parcel"].null_count == len(group):
                return reply_route.send(shard, np.zeros(0, np.int64), [])
            origin, lookup_keys = receive(group["parcel"])
            entries = [column for name in packed_cols for column in unpack(group[name])]
            entries = entries or np.zeros((len(lookup_keys), 0), np.int64)
            indices = find_rows(entries[: len(lookup_keys)], lookup_keys)
            results = [
                np.append(column, 0)[indices] for column in entries[len(lookup_keys) :]
            ]
            zeros = [np.broadcast_to(np.int64(0), len(indices))] * (
                num_values - len(results)
            )
            return reply_route.send(shard, origin, results + zeros)

        num_replicas = max(1, math.ceil(keys / self.shards / keys_per_task))
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        with Scratch(requesters.sparkSession, "requests") as tmp:
            requests = tmp.table(
                request_route.deliver(
                    requesters.mapInArrow(send_requests, MESSAGE_SCHEMA)
                ),
                "requests",
            )
            dfs = [
                requests.withColumn(
                    "copy", F.pmod(F.hash("parcel"), F.lit(num_replicas))
                ),
                self.rows.withColumn("copy", replica_id),
            ]
            replies = cogroup_in_passes(
                dfs, handle_requests, MESSAGE_SCHEMA, num_passes, also_by=["copy"]
            )
            return scratch.in_waves(map(reply_route.deliver, replies), "replies")


def gather_lookup_results(
    shard_ids: np.ndarray, group: pa.Table, values: int
) -> list[np.ndarray]:
    """Return the looked-up values in request order, given the shard each key was sent to."""
    if not len(shard_ids):
        return list(np.zeros((values, 0), np.int64))
    return receive_replies(group["parcel"], shard_ids)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def read_blocks(docs: DataFrame) -> DataFrame:
    """Encode documents as blocks, each with a unique ``destination``. Materialize before use.

    ``codes`` holds each document as START, its words and END. For every code, ``words`` holds the
    two 32-bit halves of the hash of its ASCII-lowercased word, and its count in the block.
    """

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            boundaries = np.repeat(segment_offsets(words.per_text), 2)[1:-1]
            codes = np.insert(
                words.codes + _FIRST_WORD_ID,
                boundaries,
                np.tile([START, END], len(batch)),
            )
            hashes = np.pad(hash_strings(words.distinct), (_FIRST_WORD_ID, 0))
            hash_halves = hashes.view(np.uint32).reshape(-1, 2).T
            counts = np.bincount(codes, minlength=len(hashes))
            doc_ids = to_lists(batch["doc_id"], [len(batch)])
            yield pa.record_batch(_build_block(doc_ids, codes, [*hash_halves, counts]))

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(encode_blocks, _BLOCKS_SCHEMA).withColumn(
        "destination", F.monotonically_increasing_id()
    )


def _build_block(doc_ids: pa.Array, codes: np.ndarray, words: Columns) -> dict:
    return {
        "doc_ids": doc_ids,
        "tokens": [len(codes)],
        "distinct_words": [len(words[0])],
        "codes": [pack([codes])],
        "words": [pack(words)],
    }


def sum_column(blocks: DataFrame, column: str) -> int:
    return blocks.agg(F.sum(column)).first()[0] or 0


def _unpack_word_counts(block: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [column[_FIRST_WORD_ID:] for column in unpack(block["words"])]


def build_vocabulary_rows(blocks: DataFrame, shards: int) -> DataFrame:
    """Build table rows mapping word hashes to ids. Frequent words get small ids to compress well."""
    route = Route(shards)

    def send_word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            *hash_halves, counts = _unpack_word_counts(block)
            yield route.send(0, shard_of(hash_halves, shards), [*hash_halves, counts])

    def assign_ids(shard: int, group: pa.Table) -> pa.RecordBatch:
        _, (*hash_halves, counts) = receive(group["parcel"])
        hash_halves, (counts,) = sum_by_key(hash_halves, [counts])
        ids = np.empty(len(counts), np.int64)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(len(ids)) * shards + shard + _FIRST_WORD_ID
        )
        return pa.record_batch(
            {"destination": [shard], "entries": [pack([*hash_halves, ids])]}
        )

    messages = route.deliver(
        blocks.select("words").mapInArrow(send_word_counts, MESSAGE_SCHEMA)
    )
    return cogroup_by_destination(
        [messages], assign_ids, "destination long, entries binary"
    )


def with_word_ids(
    blocks: DataFrame, vocabulary: ShardedTable, keys_per_task: int, scratch: Scratch
) -> DataFrame:
    """Replace ``words`` with each code's vocabulary id, and renumber the codes in id order.

    The result depends on a table in ``scratch``, so materialize it before ``scratch`` is closed.
    """
    shards = vocabulary.shards

    def recode_block(block: int, group: pa.Table) -> pa.RecordBatch:
        (vocab_ids,) = gather_lookup_results(
            shard_of(_unpack_word_counts(group)[:2], shards), group, 1
        )
        ids = np.concatenate(
            [np.arange(_FIRST_WORD_ID), np.where(vocab_ids > 0, vocab_ids, UNKNOWN)]
        )
        ids, code_map = np.unique(ids, return_inverse=True)
        (codes,) = unpack(group["codes"])
        doc_ids = group["doc_ids"].drop_null().combine_chunks()
        downcast_ids = ids.astype(np.int32) if ids[-1] < 1 << 31 else ids
        columns = _build_block(
            doc_ids, code_map.astype(np.int32)[codes], [downcast_ids]
        )
        return pa.record_batch({**columns, "destination": [block]})

    replies = vocabulary.look_up(
        blocks.select("destination", "words"),
        lambda block: _unpack_word_counts(block)[:2],
        sum_column(blocks, "distinct_words"),
        keys_per_task,
        scratch,
    )
    return cogroup_by_destination(
        [blocks, replies], recode_block, f"{_BLOCKS_SCHEMA}, destination long"
    )


def extract_block_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return a block's distinct n-grams of all lengths and, per length, each token's n-gram index.

    N-grams are ``order`` columns of ids, most recent word first. Context before the beginning of a
    document is padded with START.
    """
    (codes,), (ids,) = unpack(block["codes"]), unpack(block["words"])
    history = [codes]
    parts = []
    ngram_indices = []
    inverse = np.int64(0)
    for length in range(1, order + 1):
        unique_indices, inverse = _factorize(inverse * len(ids) + history[-1])
        ngram_indices.append(inverse + sum(len(part[0]) for part in parts))
        padding = [np.full(len(unique_indices), ABSENT, ids.dtype)] * (order - length)
        parts.append([ids.take(column[unique_indices]) for column in history] + padding)
        history.append(np.where(codes == START, codes, np.roll(history[-1], 1)))
    return [np.concatenate(column) for column in zip(*parts)], ngram_indices


def ngram_lengths(ngrams: Columns) -> np.ndarray:
    return np.sum([column != ABSENT for column in ngrams], axis=0, dtype=np.int8)


def sum_by_document(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Sum per-token values for each document, including END but excluding START."""
    lengths = np.diff(np.flatnonzero(is_start), append=len(is_start)) - 1
    return segment_sums(values[~is_start], lengths)
