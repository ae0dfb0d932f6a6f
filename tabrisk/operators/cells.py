"""Unpivot numeric columns so that all can be profiled with one scan and one small shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import to_double_array
from tabrisk.sources.tables import create_local_df, repartition_to_cores


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Return each cell's ``position`` in ``columns`` and ``value`` as a row, with -0 as 0."""
    long_df = repartition_to_cores(df).select(
        *id_cols, F.posexplode(to_double_array(columns)).alias("position", "value")
    )
    return long_df.withColumn("value", F.col("value") + 0.0)


def with_feature_names(
    summary: DataFrame, columns: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Replace a summary's ``position`` with the ``feature`` name.

    Columns missing from the summary still get a row, with 0 in ``counts`` and null elsewhere.
    """
    names_df = create_local_df(
        summary.sparkSession, enumerate(columns), "position int, feature string"
    )
    joined_df = names_df.join(
        broadcast_column_summary(summary), "position", "left"
    ).drop("position")
    return joined_df.fillna(0, list(counts)) if counts else joined_df


def broadcast_column_summary(summary: DataFrame) -> DataFrame:
    """Mark a table with one row per column for broadcast, since the schema bounds its size."""
    return F.broadcast(summary)


def stable_stddev(value: Column, sample: bool = True) -> Column:
    """Return the standard deviation, exactly 0 for a constant despite rounding in partial sums."""
    stddev = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return stddev * (F.min(value) < F.max(value)).cast("int")
