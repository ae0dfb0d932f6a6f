"""Find, count and assign unique keys to duplicate rows."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabrisk.functions.columns import named, quoted
from tabrisk.functions.draws import hash_bucket

# Each group of duplicates is salted across at most this many join keys.
_SALT_BUCKETS = 1024

# Maximum number of copies of a row that a task generates in one chunk.
_RUN_LENGTH = 65_536


def _hash_arguments_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL hash arguments that match iff rows are equal, treating null as NaN and -0 as 0."""
    parts = []
    for name in columns:
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            parts.append(f"coalesce({quoted(name)} + 0D, double('nan'))")
        else:
            # The hash skips nulls, so their position has to be hashed too.
            parts.append(f"{quoted(name)} is null, {quoted(name)}")
    return ", ".join(parts)


def _fingerprint(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash to shuffle instead of a row. No collision is expected in 10^15 rows."""
    hash_args = _hash_arguments_sql(df, columns)
    return [
        F.expr(f"xxhash64('{half}', {hash_args})").alias(half)
        for half in ("high", "low")
    ]


def table_digest(df: DataFrame, **params) -> str:
    """Return a digest of a table's schema, its rows and ``params``, independent of row order.

    Fingerprints are summed, so every duplicate counts and each task sends only three numbers.
    """
    sums = (F.sum(F.col(half).cast("decimal(38, 0)")) for half in ("high", "low"))
    totals = df.select(_fingerprint(df, df.columns)).agg(F.count("*"), *sums).first()
    payload = json.dumps([df.dtypes, totals, params], sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:32]


def find_duplicate_rows(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Find rows that duplicate one with a smaller key, with their group's minimum key and size."""
    hashed_df = df.select(
        *_fingerprint(df, columns),
        named(key),
        hash_bucket(_SALT_BUCKETS, "copy", named(key)).alias("salt"),
    )
    first_key = f"first_{key}"
    duplicate_groups = (
        hashed_df.groupBy("high", "low")
        .agg(
            F.min(named(key)).alias(first_key),
            F.count("*").alias("group_size"),
            F.collect_set("salt").alias("salts"),
        )
        .where(F.col("group_size") > 1)
        .withColumn("salt", F.explode("salts"))
    )
    return (
        hashed_df.join(duplicate_groups, ["high", "low", "salt"])
        .where(named(key) != named(first_key))
        .select(named(key), named(first_key), "group_size")
    )


def count_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``surplus``, the number of duplicates excluding first occurrences."""
    group_sizes = df.groupBy(*_fingerprint(df, columns)).count()
    return group_sizes.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("surplus")
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Copies are split into chunks and repartitioned first, so a large count does not skew one task.
    """
    total = F.col(count_col).cast("long")
    start = F.col("run_start")
    starts = F.sequence(
        F.lit(0).cast("long"), total - 1, F.lit(_RUN_LENGTH).cast("long")
    )
    return (
        df.where(total > 0)
        .withColumn("run_start", F.explode(starts))
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn(
            index_col,
            F.explode(F.sequence(start, F.least(start + _RUN_LENGTH, total) - 1)),
        )
        .drop("run_start", count_col)
    )


def with_row_key(df: DataFrame, key: str) -> DataFrame:
    """Add a surrogate key that does not depend on row order or partitioning.

    The key is a hash of the row's values and its index among its duplicates.
    """
    counts_df = df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("_copies"))
    row_key = F.expr(f"xxhash64({_hash_arguments_sql(df, df.columns)}, _copy)")
    return repeat_rows(counts_df, "_copies", "_copy").select(
        row_key.alias(key), *map(quoted, df.columns)
    )
