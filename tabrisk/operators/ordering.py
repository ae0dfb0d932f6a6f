"""Running totals and exact quantiles over groups of any size.

A window over a whole group sorts that group in one task, and ``percentile`` holds all its values
in one task's memory. This module range-partitions each group into slices instead. Windows run
within a slice, and only the per-slice totals are combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.runtime.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def with_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``slice`` id that increases with ``order_by`` in each group; slices are similar in size.

    Range boundaries are sampled, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )


def exclusive_cumsum(
    weight: Column | str, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``weight`` over the preceding rows in each window. Use only for bounded-size windows."""
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight).over(preceding_rows), F.lit(0))


def _slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], weight: Column | str
) -> DataFrame:
    return (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(F.sum(weight).alias("slice_weight"))
        .withColumn(
            "slice_offset", exclusive_cumsum("slice_weight", group_cols, ["slice"])
        )
        .withColumn(
            "group_weight", F.sum("slice_weight").over(Window.partitionBy(*group_cols))
        )
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based rank within each group. ``order_by`` must not produce ties."""
    sliced_df = checkpoint(with_range_slices(df, group_cols, order_by))
    offsets = _slice_offsets(sliced_df, group_cols, F.lit(1))
    rank_in_slice = F.row_number().over(
        Window.partitionBy(*group_cols, "slice").orderBy(*order_by)
    )
    return sliced_df.join(offsets, [*group_cols, "slice"]).select(
        *df.columns, (F.col("slice_offset") + rank_in_slice).alias("place")
    )


def exact_quantiles(
    frequencies: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute per-group quantiles, one column each, from ``value`` and its frequency ``rows``.

    Each quantile is linearly interpolated at position ``probability * (n - 1)`` of the sorted
    values. Only the slices that contain such a position are sorted.
    """
    sliced_df = checkpoint(with_range_slices(frequencies, group_cols, ["value"]))
    positions = {
        name: (F.col("group_weight") - 1) * probability
        for name, probability in probabilities.items()
    }

    def contains_rank(start_col: str, length_col: str, rank: Column) -> Column:
        return (F.col(start_col) <= rank) & (
            rank < F.col(start_col) + F.col(length_col)
        )

    def value_at(rank: Column) -> Column:
        return F.max(F.when(contains_rank("first_rank", "rows", rank), F.col("value")))

    def interpolate(position: Column) -> Column:
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    ranks = F.array(
        *(round_fn(p) for p in positions.values() for round_fn in (F.floor, F.ceil))
    )
    target_slices = _slice_offsets(sliced_df, group_cols, "rows").where(
        F.exists(
            ranks, lambda rank: contains_rank("slice_offset", "slice_weight", rank)
        )
    )
    first_rank = F.col("slice_offset") + exclusive_cumsum(
        "rows", [*group_cols, "slice"], ["value"]
    )
    return (
        sliced_df.join(target_slices, [*group_cols, "slice"])
        .withColumn("first_rank", first_rank)
        .groupBy(*group_cols)
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )
