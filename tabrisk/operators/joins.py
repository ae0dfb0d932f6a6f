"""A salted equi-join that handles skew from hot keys or null keys on either side."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import named, quoted
from tabrisk.functions.draws import hash_bucket
from tabrisk.runtime.storage import checkpoint

# A key that produces more rows than this is split into tiles (pairs of a left and a right shard)
# that each produce roughly this many.
TILE_ROWS = 100_000

_TILES_PER_TASK = 100
_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Assumes a few small columns."""
    return F.broadcast(narrow_df) if row_count <= _MAX_BROADCAST_ROWS else narrow_df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint. Spark's size estimates count an array as one element, so it would
    otherwise broadcast a table of long arrays that far exceeds the broadcast threshold.
    """
    return df.hint("merge")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread them across tasks.

    ``fan_out`` is the number of rows the caller derives from each joined row. Spark's adaptive skew
    handling only considers input size, and skips joins whose partitioning is reused by the next
    operator. This function scans only the keys and detects hot ones by the product of their left
    and right counts. It falls back to a regular join if there are none.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"only inner and left joins can be balanced, not {how!r}")
    right = right.where(" and ".join(f"{quoted(name)} is not null" for name in keys))
    join_key = F.struct(*map(named, keys))
    hot_keys_df = _find_hot_keys(
        left.select(join_key), right.select(join_key), max(1, TILE_ROWS // fan_out)
    )
    num_hot_keys, num_tiles = hot_keys_df.selectExpr(
        "count(*)", "sum(left_shards * right_shards)"
    ).first()
    if not num_hot_keys:
        return left.join(right, list(keys), how)
    hot_keys_df = broadcast_if_small(checkpoint(hot_keys_df), num_hot_keys)
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, num_tiles // _TILES_PER_TASK)
    salt_cols = ["left_shard", "right_shard"]

    def add_salt(df: DataFrame, salt_col: str, other_col: str) -> DataFrame:
        """Assign each hot-key row to a shard and replicate it for every shard of the other side."""
        annotated_df = df.join(
            hot_keys_df, join_key == F.col("hot_key"), "left"
        ).fillna(1, [f"{salt_col}s", f"{other_col}s"])
        # Duplicate rows differ only by position. Checkpoint so the salt is stable on task retries.
        salt = hash_bucket(
            F.col(f"{salt_col}s"), salt_col, F.monotonically_increasing_id()
        )
        return (
            checkpoint(annotated_df.withColumn(salt_col, salt))
            .withColumn(
                other_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_col}s").cast("int") - 1)),
            )
            .drop("hot_key", f"{salt_col}s")
            # An explicit partition count stops AQE from coalescing tiles based on their small input.
            .repartition(num_partitions, *map(named, keys), *salt_cols)
        )

    salted_dfs = add_salt(left, *salt_cols), never_broadcast(
        add_salt(right, *reversed(salt_cols))
    )
    joined_df = salted_dfs[0].join(salted_dfs[1], [*keys, *salt_cols], how)
    # A key with multiple right shards always has matches, so drop unmatched rows from empty shards.
    is_matched_or_single_shard = F.col("left_shards").isNotNull() | (
        F.col("right_shards") == 1
    )
    return joined_df.where(is_matched_or_single_shard).drop(
        *salt_cols, *hot_keys_df.columns
    )


def _find_hot_keys(left: DataFrame, right: DataFrame, tile_rows: int) -> DataFrame:
    """Return each ``hot_key`` with per-side shard counts for tiles of about ``tile_rows`` rows."""
    is_left = F.col("is_left")

    def compute_shard_count(on_side: Column) -> Column:
        other_side_count = F.greatest(F.count_if(~on_side), F.lit(1))
        rows_per_shard = F.greatest(
            tile_rows / other_side_count, F.lit(math.sqrt(tile_rows))
        )
        return F.greatest(F.ceil(F.count_if(on_side) / rows_per_shard), F.lit(1))

    return (
        left.toDF("hot_key")
        .withColumn("is_left", F.lit(True))
        .union(right.withColumn("is_left", F.lit(False)))
        .groupBy("hot_key")
        .agg(
            compute_shard_count(is_left).alias("left_shards"),
            compute_shard_count(~is_left).alias("right_shards"),
        )
        .where("left_shards > 1 or right_shards > 1")
    )
