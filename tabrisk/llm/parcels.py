"""Shuffle billions of small numeric records as compressed binary messages instead of rows.

Shuffling a Spark row costs about twenty bytes and a microsecond; an n-gram or a text position needs
a fraction of either. Each task therefore packs all its records for a destination into one message
(the ``parcel`` column), and Spark groups the messages by destination. Records with the same origin
and destination always stay together and keep their order.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.arrays import (
    mix64,
    is_run_start,
    concat_ranges,
    find_runs,
    argsort_ints,
)

MESSAGE_SCHEMA = "destination long, parcel binary"

Columns = Sequence[np.ndarray]

# Message header: row and column counts, then each column's dtype, minimum and byte plane count.
_SHAPE, _COLUMN = "<qB", "<3sQB"


def pack(columns: Columns, compressor: zstandard.ZstdCompressor | None = None) -> bytes:
    """Compress equal-length integer columns as byte planes of offsets from each column's minimum."""
    stream = (compressor or zstandard.ZstdCompressor(1)).compressobj()
    header = [struct.pack(_SHAPE, len(columns[0]), len(columns))]
    body = []
    for column in columns:
        bits = column.view(f"<u{column.itemsize}")
        # A broadcast (zero-stride) column is constant, so only its first value is scanned.
        values = bits if bits.strides[0] else bits[:1]
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(bits) else (0, 0)
        )
        num_planes = ((max_value - min_value).bit_length() + 7) // 8
        header.append(
            struct.pack(_COLUMN, column.dtype.str.encode(), min_value, num_planes)
        )
        offsets = values - min_value
        for plane in range(num_planes):
            body.append(stream.compress((offsets >> 8 * plane).astype(np.uint8)))
            body.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*header, *body, stream.flush()])


def unpack(messages: pa.Array | pa.ChunkedArray, skip: int = 0) -> list[np.ndarray]:
    """Decompress non-null messages and concatenate their columns, omitting the first ``skip``.

    Returns an empty list if there are no non-null messages.
    """
    decompressor = zstandard.ZstdDecompressor()
    decoded = [
        _unpack_one(message.as_py(), decompressor)[skip:]
        for message in messages.drop_null()
    ]
    return [np.concatenate(chunks) for chunks in zip(*decoded)]


def _unpack_one(
    message: bytes, decompressor: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    num_rows, num_columns = struct.unpack_from(_SHAPE, message)
    columns_start = struct.calcsize(_SHAPE)
    body_start = columns_start + num_columns * struct.calcsize(_COLUMN)
    stream = decompressor.stream_reader(message[body_start:])
    columns = []
    for dtype_code, min_value, num_planes in struct.iter_unpack(
        _COLUMN, message[columns_start:body_start]
    ):
        dtype = np.dtype(dtype_code.decode())
        bits = np.full(num_rows, min_value, f"<u{dtype.itemsize}")
        for plane in range(num_planes):
            bits += (
                np.frombuffer(stream.read(num_rows), np.uint8).astype(bits.dtype)
                << 8 * plane
            )
        columns.append(bits.view(dtype))
    return columns


class Route(NamedTuple):
    """Routes records to roughly ``destinations`` targets, identified by any non-negative integers.

    A task emits at most about ``fan_out`` messages, since packing only a few records saves nothing.
    With more destinations than that, intermediate shuffle stages (relays) repack the messages.
    """

    destinations: int
    fan_out: int = 512

    def send(
        self, origin: int, destination: np.ndarray, columns: Columns
    ) -> pa.RecordBatch:
        """Pack records into ``MESSAGE_SCHEMA`` rows. Runs inside a task."""
        origins = np.broadcast_to(np.int64(origin), len(destination))
        return self._deal([destination, origins, *columns], self.fan_out)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Relay messages sent on this route until each is keyed by its final ``destination``."""
        num_buckets = self.fan_out
        while num_buckets < self.destinations:
            num_relays = math.ceil(self.destinations / num_buckets)
            num_buckets *= self.fan_out
            messages = (
                messages.withColumn(
                    "relay", F.pmod(F.xxhash64("parcel"), F.lit(num_relays))
                )
                .groupBy("destination", "relay")
                .applyInArrow(self._relay(num_buckets), MESSAGE_SCHEMA)
            )
        return messages

    def _relay(self, num_buckets: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: pa.table(self._deal(unpack(group["parcel"]), num_buckets))

    def _deal(self, records: Columns, num_buckets: int) -> pa.RecordBatch:
        bucket_ids = (
            records[0]
            if num_buckets >= self.destinations
            else mix64(records[0]) % num_buckets
        )
        if not _are_lanes_contiguous(bucket_ids, num_buckets):
            order = argsort_ints(bucket_ids)
            bucket_ids = bucket_ids.take(order)
            records = [
                column.take(order) if column.strides[0] else column
                for column in records
            ]
        starts, lengths = find_runs(bucket_ids)
        compressor = zstandard.ZstdCompressor(1)
        messages = [
            pack([column[start : start + length] for column in records], compressor)
            for start, length in zip(starts, lengths)
        ]
        destinations = bucket_ids[starts].astype(np.int64)
        return pa.record_batch(
            {"destination": destinations, "parcel": pa.array(messages, pa.binary())}
        )


def _are_lanes_contiguous(bucket_ids: np.ndarray, num_buckets: int) -> bool:
    """Check if each bucket's records are already contiguous, as in replies to delivered messages."""
    is_first = is_run_start(bucket_ids)
    return (num_runs := np.count_nonzero(is_first)) <= num_buckets and len(
        np.unique(bucket_ids[is_first])
    ) == num_runs


def receive(messages: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Unpack one or more delivered messages into per-record origins and payload columns."""
    origin, *columns = unpack(messages, skip=1)
    return origin, columns


def receive_replies(
    messages: pa.ChunkedArray, destinations: np.ndarray
) -> list[np.ndarray]:
    """Unpack replies in request order, given the destination each request was sent to."""
    origin, columns = receive(messages)
    reply_indices = np.empty(len(destinations), np.int64)
    starts, lengths = find_runs(origin)
    run_order = argsort_ints(origin[starts])
    reply_indices[argsort_ints(destinations)] = concat_ranges(
        starts[run_order], lengths[run_order]
    )
    return [column.take(reply_indices) for column in columns]


def cogroup_by_destination(
    dfs: Sequence[DataFrame],
    func: Callable[[int, pa.Table], pa.RecordBatch],
    schema: str,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Union the DataFrames, group by ``destination`` and apply ``func`` to each group.

    Columns missing from a DataFrame are filled with nulls.
    """

    def apply_to_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(func(key[0].as_py(), group))

    union_df = reduce(lambda left, right: left.unionByName(right, True), dfs)
    return union_df.groupBy("destination", *also_by).applyInArrow(
        apply_to_group, schema
    )


def cogroup_in_passes(
    dfs: Sequence[DataFrame],
    func: Callable[[int, pa.Table], pa.RecordBatch],
    schema: str,
    num_passes: int,
    also_by: Sequence[str] = (),
) -> list[DataFrame]:
    """Split :func:`cogroup_by_destination` into passes that each shuffle a subset of destinations.

    Every pass (wave) scans all the DataFrames, so they should be materialized.
    """
    if num_passes < 1:
        raise ValueError("there must be at least one wave")
    pass_id = F.pmod(F.xxhash64("destination"), F.lit(num_passes))
    return [
        cogroup_by_destination(
            [df.where(pass_id == i) for df in dfs], func, schema, also_by
        )
        for i in range(num_passes)
    ]
