"""Skew-tolerant group operations using only the DataFrame API."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators.ordering import exclusive_cumsum

log = logging.getLogger("tabrisk")

# One salt for each bit of a long.
_NUM_SALTS = 64

_SLICES_PER_PARTITION = 4


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and deterministically keep one row per key.

    Logs a warning with the number of null-key and duplicate rows dropped. Only the keys are
    shuffled unless duplicates are found.
    """
    has_key = F.col(key).isNotNull()
    drop_counts = F.sum(F.when(~has_key, F.col("count"))), F.sum(
        F.when(has_key, F.col("count") - 1)
    )
    num_nulls, num_duplicates = (
        count or 0 for count in rows.groupBy(key).count().agg(*drop_counts).first()
    )
    if num_nulls or num_duplicates:
        log.warning(
            "left out %d rows without a %s, and %d that repeat one",
            num_nulls,
            key,
            num_duplicates,
        )
    valid_rows = rows.where(has_key)
    if not num_duplicates:
        return valid_rows
    row_structs = valid_rows.select(key, F.struct("*").alias("row"))
    return (
        row_structs.groupBy(key)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def compute_salt(salt_by: str) -> Column:
    """Compute a per-row ``salt`` to distribute a skewed join key across tasks."""
    return F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS))


def collect_salt_mask() -> Column:
    """Aggregate a group's ``salt`` values into the ``salts`` bitmask."""
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts() -> Column:
    """Explode ``salts`` into one row per salt in use, minimizing replication for small groups."""
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    return F.explode(used_salts).alias("salt")


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy ``having``.

    A window would shuffle an entire group to one task. Instead, groups are pre-aggregated and
    joined back with a salt derived from ``salt_by``. Adaptive query execution can split a skewed
    join further. Rows with a null key are dropped.
    """
    salted = rows.withColumn("salt", compute_salt(salt_by))
    aggregates = (
        salted.groupBy(key)
        .agg(
            collect_salt_mask(),
            *(agg_expr.alias(name) for name, agg_expr in totals.items()),
        )
        .where(having)
        .select(key, *totals, explode_salts())
    )
    return salted.join(aggregates, [key, "salt"]).drop("salt")


def slice_count(spark: SparkSession) -> int:
    """Return the number of table slices needed to give each shuffle partition several."""
    return _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    weight: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group exclusive prefix sum of ``weight``, ordered by ``slice`` then ``order_cols``.

    Each window covers either a single slice of a group or the group's per-slice totals.
    """
    slice_keys = [*group_cols, "slice"]
    offsets = (
        rows.groupBy(*slice_keys)
        .agg(F.sum(weight).alias("slice_weight"))
        .select(
            *slice_keys,
            exclusive_cumsum("slice_weight", group_cols, ["slice"]).alias(
                "slice_offset"
            ),
        )
    )
    prefix_sum = F.col("slice_offset") + exclusive_cumsum(
        weight, slice_keys, order_cols
    )
    return (
        rows.join(offsets, slice_keys)
        .withColumn(output_col, prefix_sum)
        .drop("slice", "slice_offset")
    )
