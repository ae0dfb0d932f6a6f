"""Large-scale duplicate detection for hashed items, such as text positions or shingles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabrisk.functions.matrices import to_lists
from tabrisk.llm.arrays import hash_rows, mix64, is_run_start, find_runs
from tabrisk.llm.parcels import MESSAGE_SCHEMA, Route, cogroup_by_destination, receive

_ITEMS_PER_SHARD = 1 << 20


class HashedItems(NamedTuple):
    """Items located at an ``offset`` within an ``owner``, each with a 64-bit hash (``name``).

    Hashes are truncated, so about one item in 4,000 is falsely flagged as a duplicate. There are
    no false negatives.
    """

    owner: np.ndarray
    offset: np.ndarray
    name: np.ndarray


def find_duplicate_hashes(
    df: DataFrame,
    hash_items: Callable[[Iterable[pa.RecordBatch]], Iterable[HashedItems]],
    expected_items: int,
) -> DataFrame:
    """Return each ``owner`` with the ``offsets`` of its items whose hash occurs more than once.

    ``expected_items`` determines the number of shards, each of which sorts its hashes. To avoid
    skew from frequent hashes, only one occurrence per batch is sent to the hash's own shard.
    """
    route = Route(max(1, math.ceil(expected_items / _ITEMS_PER_SHARD)))

    def send_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owner, offset, hashes in hash_items(batches):
            has_duplicate, is_repeat = _flag_duplicates(hashes)
            shard = hashes >> 32
            shard[is_repeat] = hash_rows([owner[is_repeat], offset[is_repeat]])
            records = [
                owner,
                offset,
                has_duplicate.view(np.uint8),
                hashes.astype(np.uint32),
            ]
            yield route.send(0, shard % route.destinations, records)

    def send_duplicates(shard: int, arrived: pa.Table) -> pa.RecordBatch:
        _, (owner, offset, has_batch_duplicate, hashes) = receive(arrived["parcel"])
        has_duplicate = _flag_duplicates(hashes)[0] | has_batch_duplicate.view(bool)
        return route.send(
            0,
            mix64(owner[has_duplicate]) % route.destinations,
            [owner[has_duplicate], offset[has_duplicate]],
        )

    by_hash = route.deliver(df.mapInArrow(send_hashes, MESSAGE_SCHEMA))
    by_owner = route.deliver(
        cogroup_by_destination([by_hash], send_duplicates, MESSAGE_SCHEMA)
    )
    return cogroup_by_destination(
        [by_owner], _group_offsets_by_owner, "owner long, offsets array<int>"
    )


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of a duplicate hash, and all but its first when sorted."""
    order = np.argsort(hashes)
    equals_previous = ~is_run_start(hashes[order])
    has_duplicate, is_repeat = np.empty((2, len(order)), bool)
    has_duplicate[order], is_repeat[order] = (
        equals_previous | np.roll(equals_previous, -1),
        equals_previous,
    )
    return has_duplicate, is_repeat


def _group_offsets_by_owner(shard: int, arrived: pa.Table) -> pa.RecordBatch:
    _, (owner, offset) = receive(arrived["parcel"])
    order = np.argsort(owner)
    starts, lengths = find_runs(owner[order])
    offsets = to_lists(pa.array(offset[order], pa.int32()), lengths)
    return pa.record_batch({"owner": owner[order[starts]], "offsets": offsets})
