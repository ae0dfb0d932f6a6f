"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. The mix is a sequence of slots, one per block. Slot ``i`` is assigned a source by looking
up the golden-ratio point ``i * phi mod 1`` in the cumulative weights, and a source's n-th slot gets
its n-th block. This keeps the sources in proportion both overall and in any contiguous slot range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.draws import SEED
from tabrisk.llm.groups import deduplicate_by_key, slice_count, with_prefix_sum
from tabrisk.llm.scratch import lasting_table
from tabrisk.sources.tables import create_local_df

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 200

_SOURCES_SCHEMA = (
    "source string, source_number int, source_size long, target double, "
    "quota long, epochs int, slices int"
)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    - ``sizes``: the ``doc_id``, ``source`` and ``size`` (word count) of every document.
    - ``sources``: each ``source`` with its ``source_size`` and its ``target`` in words.
    - ``pieces``: the document spans in each ``slot``. A span has a ``doc_id``, ``source``, ``epoch``,
      start (``first_word``), length (``words``) and ``offset`` in the slot. Indices are zero-based.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, source size, source target and words sampled (``taken``)."""
        sampled_words = self.pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        return (
            _join_sources(self.sizes, self.sources)
            .join(sampled_words, "doc_id", "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch in which it is sampled.

        Texts are never truncated: the document at which a source reaches its target is included
        if at least half of it is sampled.
        """
        copy_counts = (
            self.pieces.groupBy("doc_id")
            .agg(F.round(F.sum("words") / F.max("size")).cast("int").alias("copies"))
            .where("copies > 0")
        )
        unique_docs = deduplicate_by_key(docs, "doc_id").select(
            "doc_id", F.struct("*").alias("row")
        )
        return unique_docs.join(copy_counts, "doc_id").select(
            F.inline(F.array_repeat("row", "copies"))
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = SEED,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` is a mapping from source to weight, or a callable that builds one from the sources
    sorted by code point, nulls last. Sources without a weight are not sampled. Each target is capped
    at ``max_epochs`` times the source size, and the excess is redistributed by weight. Each source
    contributes its target, rounded to the nearest word. One row per source is collected and
    broadcast, so exceeding ``max_sources`` raises a ValueError.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled; long
    texts span multiple blocks. Rows with a null ID are dropped and the rest are deduplicated by ID.
    The result depends only on IDs, sources, sizes and ``seed``, not on other columns or the order
    of identical documents. An empty table produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    sizes = deduplicate_by_key(docs, "doc_id").select(
        "doc_id", "source", word_count.alias("size")
    )
    sizes = lasting_table(sizes, "sizes")

    totals = _collect_source_totals(sizes, max_sources)
    source_names = [total.source for total in totals]
    source_weights = weights(source_names) if callable(weights) else weights
    targets = allocate_capped_targets(
        [source_weights.get(name, 0) for name in source_names],
        [max_epochs * total.words for total in totals],
        budget * sum(total.words for total in totals),
    )
    sources = _build_source_table(spark, totals, targets)
    schedule = build_schedule(
        spark, [math.ceil(round(target) / block_words) for target in targets]
    )
    pieces = _assign_blocks(sizes, sources, block_words, seed).join(
        schedule, ["source_number", "block"]
    )
    columns = (
        "slot",
        "offset",
        "source",
        "doc_id",
        "epoch",
        "first_word",
        "words",
        "size",
    )
    return MixPlan(
        sizes,
        sources.select("source", "source_size", "target"),
        pieces.select(*columns),
    )


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = [Fraction(weight) for weight in weights]
    nonzero_indices = [index for index, weight in enumerate(exact_weights) if weight]
    targets = [0.0] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights)
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / exact_weights[index]
    ):
        target = min(caps[index], remaining * exact_weights[index] / remaining_weight)
        targets[index] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - exact_weights[index]
    return targets


def find_golden_stride(num_slots: int) -> int:
    """Find a stride near ``num_slots / phi`` that is coprime with ``num_slots``.

    Such a stride visits every point once, so each source gets exactly its number of blocks. Smaller
    continued fraction terms of ``stride / num_slots`` give lower discrepancy over a range of slots.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(1, ideal - _MAX_STRIDE_CANDIDATES),
        min(num_slots, ideal + _MAX_STRIDE_CANDIDATES),
    )
    coprimes = [stride for stride in candidates if math.gcd(stride, num_slots) == 1]
    return min(
        coprimes,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
        default=1,
    )


def build_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a ``source_number`` and a ``block``, its rank among that source's slots.

    ``block_counts`` holds the number of slots to assign to each source.
    """
    num_slots = sum(block_counts)
    # Bin points into as many equal-width cells as sources, turning the range join into an equi-join.
    cell_size = num_slots // max(1, len(block_counts)) + 1
    intervals = [
        (cell, source_number, high - count, high)
        for source_number, (count, high) in enumerate(
            zip(block_counts, accumulate(block_counts))
        )
        for cell in range((high - count) // cell_size, (high - 1) // cell_size + 1)
    ]
    intervals = create_local_df(
        spark, intervals, "cell long, source_number int, low long, high long"
    )
    point = (
        F.col("slot").cast("decimal(19)")
        * find_golden_stride(num_slots)
        % max(1, num_slots)
    )
    assigned = (
        spark.range(num_slots)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
        .withColumn("cell", F.expr(f"point div {cell_size}"))
        .join(F.broadcast(intervals), "cell")
        .where("low <= point and point < high")
        .withColumn("slice", F.expr(f"slot div {num_slots // slice_count(spark) + 1}"))
    )
    ranked = with_prefix_sum(assigned, "block", F.lit(1), ["source_number"], ["slot"])
    return ranked.select("slot", "source_number", "block")


def _collect_source_totals(sizes: DataFrame, max_sources: int) -> list[Row]:
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")
    )
    rows = (
        totals.orderBy(F.col("source").asc_nulls_last())
        .limit(max_sources + 1)
        .collect()
    )
    if len(rows) > max_sources:
        raise ValueError(
            f"there are more than {max_sources} sources; raise max_sources"
        )
    return rows


def _build_source_table(
    spark: SparkSession, totals: list[Row], targets: list[float]
) -> DataFrame:
    docs_per_slice = sum(total.docs for total in totals) / slice_count(spark)
    rows = []
    for source_number, (total, target) in enumerate(zip(totals, targets)):
        quota = round(target)
        num_epochs = math.ceil(quota / max(1, total.words))
        num_slices = math.ceil(total.docs / docs_per_slice)
        rows.append(
            (
                total.source,
                source_number,
                total.words,
                target,
                quota,
                num_epochs,
                num_slices,
            )
        )
    return create_local_df(spark, rows, _SOURCES_SCHEMA)


def _join_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    return sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )


def _assign_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled documents into per-block spans, up to the source's quota."""
    shuffled = (
        _join_sources(sizes, sources)
        .where("size > 0 and epochs > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        # Slices are contiguous ranges of the hash, so the slice count does not affect the order.
        .withColumn(
            "slice", F.shiftright(F.shiftright("draw", 32) * F.col("slices"), 32)
        )
    )
    doc_offsets = with_prefix_sum(
        shuffled, "ahead", F.col("size"), ["source_number", "epoch"], ["draw", "doc_id"]
    )
    spanned_blocks = F.expr(
        f"sequence(begins div {block_words}, (ends - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("begins", block_start)
    end = F.least("ends", block_start + block_words)
    return (
        doc_offsets.withColumn(
            "begins", F.col("epoch") * F.col("source_size") + F.col("ahead")
        )
        .where("begins < quota")
        .withColumn("ends", F.least(F.col("begins") + F.col("size"), "quota"))
        .withColumn("block", F.explode(spanned_blocks))
        .withColumn("offset", start - block_start)
        .withColumn("first_word", start - F.col("begins"))
        .withColumn("words", end - start)
    )
