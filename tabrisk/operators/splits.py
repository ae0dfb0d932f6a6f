"""Exact-size random splits and folds that do not shuffle the data.

Each row gets a pseudorandom draw from its key. A few histogram passes over key and label find each
class's draw thresholds, and rows are then assigned by comparison. No rows are sorted or shuffled,
and the result is independent of row order and partitioning. Rows that share a key stay together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import named
from tabrisk.functions.draws import SEED, draw

TEST_FRACTION = 0.2
DEFAULT_FOLDS = 5

# Each pass narrows a cut point to one of 2^12 buckets. Once few enough rows remain, a final pass
# counts individual draws. Both limits bound how much one pass collects to the driver.
_BITS_PER_PASS = 12
_LAST_PASS_ROWS = 32_768

Histogram = dict[int, list[tuple[int, int]]]


class ShuffledRows:
    """A seeded random ordering of the rows within each class of a table."""

    def __init__(
        self, df: DataFrame, key: str, label: str | None, purpose: str, seed: int
    ):
        self._draw = draw(purpose, seed, named(key))
        self._stratum = named(label).cast("int") if label else F.lit(0)
        self._draws = df.select(
            self._stratum.alias("stratum"), self._draw.alias("draw")
        )
        self._coarse = self._histogram(self._draws, 64 - _BITS_PER_PASS)
        if not set(self._coarse) <= {0, 1}:
            raise ValueError(f"{label} must be 0 or 1 on every row to stratify by it")

    @property
    def sizes(self) -> dict[int, int]:
        """The number of rows in each class."""
        return {
            label: sum(count for _, count in buckets)
            for label, buckets in self._coarse.items()
        }

    def cuts_passed(self, cut_ranks: Mapping[int, Sequence[int]]) -> Column:
        """Count the cut points at or below each row's zero-based rank within its class."""
        num_cuts = F.lit(0)
        for label, threshold in self._draws_at(cut_ranks):
            num_cuts += ((self._stratum == label) & (self._draw >= threshold)).cast(
                "int"
            )
        return num_cuts

    def _draws_at(
        self, cut_ranks: Mapping[int, Sequence[int]]
    ) -> list[tuple[int, int]]:
        sizes, thresholds = self.sizes, []
        histogram, shift = self._coarse, 64 - _BITS_PER_PASS
        # A pending cut point lies `offset` rows of its class past the draw `start`.
        pending_cuts = [
            (label, -(1 << 63), offset)
            for label, ranks in cut_ranks.items()
            for offset in ranks
            if offset < sizes[label]
        ]
        while True:
            narrowed, remaining_rows = [], 0
            for label, start, offset in pending_cuts:
                start, count, offset = _find_containing_range(
                    histogram[label], start, offset
                )
                if offset == 0 or shift == 0:
                    thresholds.append((label, start))
                else:
                    narrowed.append((label, start, offset))
                    remaining_rows += count
            if not narrowed:
                return thresholds
            pending_cuts = narrowed
            in_buckets = F.shiftright("draw", shift).isin(
                [start >> shift for _, start, _ in narrowed]
            )
            shift = (
                0
                if remaining_rows <= _LAST_PASS_ROWS
                else max(shift - _BITS_PER_PASS, 0)
            )
            histogram = self._histogram(self._draws.where(in_buckets), shift)

    @staticmethod
    def _histogram(draws: DataFrame, shift: int) -> Histogram:
        """Return each class's sorted (lower bound, row count) buckets of width 2^shift."""
        start = F.shiftleft(F.shiftright("draw", shift), shift)
        stratum = F.when(F.col("stratum").isin(0, 1), F.col("stratum")).otherwise(-1)
        histogram = defaultdict(list)
        for label, lower_bound, count in sorted(
            draws.groupBy(stratum, start).count().collect()
        ):
            histogram[label].append((lower_bound, count))
        return dict(histogram)


def _find_containing_range(
    buckets: list[tuple[int, int]], start: int, offset: int
) -> tuple[int, int, int]:
    for lower_bound, count in buckets:
        if lower_bound >= start:
            if offset < count:
                return lower_bound, count, offset
            offset -= count
    raise RuntimeError("the table changed between two passes over it")


def allocate_proportionally(total: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate ``total`` in proportion to class sizes, using the largest remainder method."""
    num_rows = sum(sizes.values())
    quotas = {label: total * size // num_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(total * sizes[label] % num_rows), label)
    )
    for label in by_remainder[: total - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_split(
    df: DataFrame,
    key: str,
    stratify_by: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: "test" for exactly ``ceil(test_share * n)`` rows, else "train"."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    rows = ShuffledRows(df, key, stratify_by, "split", seed)
    test_size = math.ceil(
        Fraction(test_share).limit_denominator() * sum(rows.sizes.values())
    )
    cut_ranks = {
        label: [quota]
        for label, quota in allocate_proportionally(test_size, rows.sizes).items()
    }
    return df.withColumn(
        "split", F.when(rows.cuts_passed(cut_ranks) == 0, "test").otherwise("train")
    )


def fold_column(
    df: DataFrame, key: str, label: str, folds: int = DEFAULT_FOLDS, seed: int = SEED
) -> Column:
    """Return each row's one-based fold. Fold sizes differ by at most 1, per class and in total."""
    if folds < 2:
        raise ValueError(f"at least 2 folds are needed, not {folds}")
    rows = ShuffledRows(df, key, label, "fold", seed)
    cut_ranks, num_assigned = {}, 0
    for stratum, size in sorted(rows.sizes.items()):
        # Assign remainder rows round-robin, continuing from where the previous class stopped.
        fold_sizes = [
            size // folds + ((fold - num_assigned) % folds < size % folds)
            for fold in range(folds)
        ]
        cut_ranks[stratum] = list(accumulate(fold_sizes))[:-1]
        num_assigned += size
    return rows.cuts_passed(cut_ranks) + 1


def with_folds(
    df: DataFrame, key: str, label: str, folds: int = DEFAULT_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column computed by :func:`fold_column`."""
    return df.withColumn("fold", fold_column(df, key, label, folds, seed))
