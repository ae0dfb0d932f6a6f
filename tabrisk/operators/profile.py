"""Profiling for mixed-type tables: column roles, missing values, levels and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.columns import label_at, named
from tabrisk.functions.missing import is_missing, missing_as_null
from tabrisk.operators.cells import broadcast_column_summary
from tabrisk.operators.ordering import with_rank
from tabrisk.runtime.storage import checkpoint
from tabrisk.schema import HR_ROLES, SCALABLE_ROLES, Roles

# Stayer-to-leaver ratio above which the classes need resampling.
IMBALANCE_RATIO = 3


def preview(df: DataFrame, key_col: str, num_rows: int = 5) -> DataFrame:
    """Return the rows with the smallest keys, regardless of the table's physical layout."""
    return df.orderBy(named(key_col)).limit(num_rows)


def missing_counts(df: DataFrame) -> DataFrame:
    """Return each column's name, 0-based ``position``, ``missing_cells`` and total row count."""
    missing_per_column = F.array(
        *(F.count_if(is_missing(field)) for field in df.schema)
    )
    return (
        df.agg(F.count("*").alias("row_count"), missing_per_column.alias("gaps"))
        .select("row_count", F.posexplode("gaps").alias("position", "missing_cells"))
        .withColumn("column_name", label_at(df.columns, "position"))
    )


def overview(df: DataFrame, roles: Roles = HR_ROLES) -> DataFrame:
    """Return each column's data type, modelling role and count of non-missing values."""
    role = label_at([roles.of(field) for field in df.schema], "position")
    return missing_counts(df).select(
        "column_name",
        (F.col("position") + 1).alias("position"),
        label_at([data_type for _, data_type in df.dtypes], "position").alias(
            "data_type"
        ),
        role.alias("role"),
        role.isin(*SCALABLE_ROLES).alias("scalable"),
        "row_count",
        (F.col("row_count") - F.col("missing_cells")).alias("present"),
    )


def levels(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: Column
) -> DataFrame:
    """Unpivot the non-missing values of ``columns`` into ``column_name`` and a string ``level``."""
    string_values = F.array(
        *(missing_as_null(df.schema[name]).cast("string") for name in columns)
    )
    return (
        df.select(
            *passthrough_cols, F.posexplode(string_values).alias("position", "level")
        )
        .where(F.col("level").isNotNull())
        .withColumn("column_name", label_at(columns, "position"))
        .drop("position")
    )


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return levels(df, columns).select("column_name", "level").distinct()


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each level's row count and share of its column; ``place`` 1 is the most frequent."""
    counts = checkpoint(
        levels(df, columns)
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("row_count"))
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("filled")
    )
    return (
        with_rank(counts, ["column_name"], [F.desc("row_count"), "level"])
        .join(broadcast_column_summary(column_totals), "column_name")
        .select(
            "column_name",
            "level",
            "row_count",
            (F.col("row_count") / F.col("filled")).alias("share"),
            F.col("place").cast("int").alias("place"),
        )
    )


def rate_by_level(
    df: DataFrame, columns: Sequence[str], is_leaver: Column
) -> DataFrame:
    """Compute the percentage of leavers for each level of each column, to audit for bias."""
    return (
        levels(df, columns, is_leaver.alias("is_leaver"))
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("row_count"), F.count_if("is_leaver").alias("leavers"))
        .withColumn("leaver_pct", 100 * F.col("leavers") / F.col("row_count"))
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with both class counts and a flag for whether leavers are underrepresented."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.count_if(named(label_col) == 0).alias("stayers"),
        F.count_if(named(label_col) == 1).alias("leavers"),
    )
    ratio = F.try_divide("stayers", "leavers")
    return counts.select(
        "*",
        F.try_divide(100 * F.col("stayers"), "row_count").alias("stayer_pct"),
        F.try_divide(100 * F.col("leavers"), "row_count").alias("leaver_pct"),
        ratio.alias("ratio"),
        F.coalesce(ratio > IMBALANCE_RATIO, F.lit(False)).alias("imbalanced"),
    )
