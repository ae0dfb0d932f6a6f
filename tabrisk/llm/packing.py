"""Pack tokenized documents into fixed-length sequences with little padding.

Documents are split into pieces: full windows plus a remainder. Only the histogram of piece lengths
is collected to the driver, to plan which length combinations to use and how often. Each piece is
then assigned to a sequence by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.matrices import to_lists
from tabrisk.llm.arrays import segment_offsets, segment_ids, concat_ranges, segment_sums
from tabrisk.llm.groups import slice_count, with_prefix_sum
from tabrisk.llm.packing_plan import PackingPattern, plan_windows
from tabrisk.llm.scratch import lasting_table
from tabrisk.llm.sharing import broadcast_model
from tabrisk.llm.texts import (
    to_binary_array,
    to_byte_buffer,
    split_batches,
    sanitize_text,
)
from tabrisk.llm.tokenization import Encoder
from tabrisk.operators.ordering import exclusive_cumsum
from tabrisk.sources.tables import create_local_df

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary"
_PLACEMENTS_SCHEMA = (
    "size long, first_rank long, end_rank long, per_sequence long, first_sequence long"
)
_PIECE_ORDER = ["doc_id", "start", "doc_tokens", "piece_id"]


@dataclass(frozen=True)
class Packing:
    """Document pieces and their sequence assignments.

    - ``pieces``: one row per ``piece_id``, covering ``length`` tokens from ``start`` in a ``doc_id``
      of ``doc_tokens`` tokens. ``tokens`` holds the ids as bytes of the NumPy dtype ``token_type``.
    - ``layout``: the ``sequence_id`` and ``offset`` of each ``piece_id``, both zero-based and
      contiguous.
    """

    pieces: DataFrame
    layout: DataFrame
    token_type: str
    window: int

    def placed(self) -> DataFrame:
        """Join the pieces with their sequence ids and offsets."""
        return self.pieces.join(self.layout, "piece_id").drop("piece_id")

    def sequences(self, padding_id: int = 0) -> DataFrame:
        """Return each ``sequence_id`` with its ``input_ids`` and its pieces' doc ids and lengths.

        A sequence is padded to the window size, unless its length is already a power of two.
        """
        token_type, window = self.token_type, self.window

        @F.arrow_udf("array<int>")
        def concat_and_pad(pieces: pa.Array) -> pa.Array:
            data, offsets = to_byte_buffer(pieces.flatten())
            ids = data.view(token_type)
            byte_counts = segment_sums(
                np.diff(offsets), pieces.value_lengths().to_numpy()
            )
            token_counts = byte_counts // ids.itemsize
            lengths = np.where(
                np.bitwise_count(token_counts) == 1, token_counts, window
            )
            values = np.full(lengths.sum(), padding_id, np.int32)
            values[concat_ranges(segment_offsets(lengths)[:-1], token_counts)] = ids
            return to_lists(pa.array(values), lengths)

        parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "tokens"))
        )
        return (
            self.placed()
            .groupBy("sequence_id")
            .agg(parts.alias("parts"))
            .select(
                "sequence_id",
                concat_and_pad("parts.tokens").alias("input_ids"),
                F.col("parts.doc_id").alias("doc_ids"),
                F.col("parts.length").alias("lengths"),
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    depth: int = 3,
    length_classes: int = 512,
) -> Packing:
    """Pack ``docs`` (``doc_id``, ``text``), each followed by ``end_id``, into windows.

    The planner combines up to ``depth`` pieces by least squares, and any number greedily. Lengths
    are rounded up into at most ``length_classes`` equal-width bins, which bounds the planning cost
    for any window size.

    Null or empty text yields only ``end_id``, and long text is split into as many pieces as needed.
    Rows are not deduplicated, and null ids are preserved. Pieces of equal length are assigned in a
    deterministic order based on their ids. Empty input produces no pieces, and other columns are
    ignored.
    """
    encoder = Encoder(tokenizer_path)
    token_type = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, counts = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids.astype(token_type), segment_offsets(counts)[1:], end_id)
            yield _cut(batch["doc_id"], ids, counts + 1, window)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    pieces = texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
    pieces = lasting_table(
        pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces"
    )
    layout = assign_to_sequences(pieces.drop("tokens"), window, depth, length_classes)
    return Packing(pieces, layout, token_type, window)


def _cut(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, window: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // window)
    doc_idx = segment_ids(piece_counts)
    start = concat_ranges(0, piece_counts) * window
    length = np.minimum(window, token_counts[doc_idx] - start)
    columns = [
        doc_ids.take(doc_idx),
        start,
        length,
        token_counts[doc_idx],
        to_binary_array(token_ids, length),
    ]
    return pa.record_batch(
        columns, ["doc_id", "start", "length", "doc_tokens", "tokens"]
    )


def assign_to_sequences(
    pieces: DataFrame, window: int, depth: int, length_classes: int
) -> DataFrame:
    """Return ``piece_id``, ``sequence_id`` and ``offset`` for a materialized table of pieces."""
    spark = pieces.sparkSession
    bin_width = math.ceil(window / length_classes)
    capacity = window // bin_width
    binned_df = pieces.withColumn(
        "size", F.least(F.ceil(F.col("length") / bin_width), F.lit(capacity))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in binned_df.groupBy("size").count().collect():
        histogram[size] = count

    # Full windows can dominate, so salt each size in proportion to its count to avoid ranking skew.
    slices_by_size = histogram * slice_count(spark) // max(1, histogram.sum()) + 1
    num_slices = F.lit(slices_by_size)[F.col("size").cast("int")]
    salted_df = binned_df.withColumn(
        "slice", F.pmod(F.xxhash64(*_PIECE_ORDER[:-1]), num_slices)
    )
    placements_df = create_local_df(
        spark, _iter_placements(plan_windows(histogram, depth)), _PLACEMENTS_SCHEMA
    )
    offset = exclusive_cumsum("length", ["sequence_id"], [F.desc("size"), "rank"])
    return (
        with_prefix_sum(salted_df, "rank", F.lit(1), ["size"], _PIECE_ORDER)
        .join(F.broadcast(placements_df), "size")
        .where("first_rank <= rank and rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .select("piece_id", "sequence_id", offset.alias("offset"))
    )


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENTS_SCHEMA`` rows mapping each size's rank ranges to a pattern's sequences."""
    next_rank, first_sequence = Counter(), 0
    for sizes, repeats in patterns:
        for size, per_sequence in Counter(sizes).items():
            first_rank = next_rank[size]
            next_rank[size] += per_sequence * repeats
            yield size, first_rank, next_rank[size], per_sequence, first_sequence
        first_sequence += repeats
