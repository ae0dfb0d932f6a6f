"""Profiles of numeric columns: moments, quartiles, cardinality and correlation with the label.

Each profile has one row per column, named in ``feature``. Statistics use finite values only.
Unpartitioned windows run only over these few summary rows, never over the input data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import named
from tabrisk.functions.missing import finite_or_null, is_finite
from tabrisk.operators.cells import (
    with_feature_names,
    stable_stddev,
    unpivot_numeric,
    broadcast_column_summary,
)
from tabrisk.operators.ordering import QUARTILES, exact_quantiles

# Maximum rank error of approximate quartiles, as a fraction of the row count.
RANK_ERROR = 0.00025

# A sketch of 2^14 hashes estimates a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def moment_columns(value: Column) -> list[Column]:
    """Aggregate finite values to ``n``, ``mean``, sample ``std``, ``minimum`` and ``maximum``."""
    finite = finite_or_null(value)
    return [
        F.count(finite).alias("n"),
        F.avg(finite).alias("mean"),
        stable_stddev(finite).alias("std"),
        F.min(finite).alias("minimum"),
        F.max(finite).alias("maximum"),
    ]


def defect_columns(value: Column) -> list[Column]:
    """Return aggregates that count ``missing`` (null or NaN) and ``infinite`` values."""
    return [
        F.count_if(value.isNull() | F.isnan(value)).alias("missing"),
        F.count_if(F.abs(value) == float("inf")).alias("infinite"),
    ]


def correlation_columns(value: Column, target: Column) -> list[Column]:
    """Return aggregates ``pairs`` and Pearson's ``r``, which is null if either side is constant."""
    both_finite = is_finite(value) & is_finite(target)
    x = F.when(both_finite, value)
    y = F.when(both_finite, target)
    std_product = stable_stddev(x, sample=False) * stable_stddev(y, sample=False)
    return [
        F.count(x).alias("pairs"),
        F.try_divide(F.covar_pop(x, y), std_product).alias("r"),
    ]


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max, and missing and infinite counts."""
    value = F.col("value")
    summary = (
        unpivot_numeric(df, columns)
        .groupBy("position")
        .agg(*moment_columns(value), *defect_columns(value))
    )
    return with_feature_names(summary, columns, counts=["n", "missing", "infinite"])


def cell_quartiles(unpivoted_df: DataFrame, approximate: bool = False) -> DataFrame:
    """Compute ``q1``, ``median`` and ``q3`` per ``position``.

    Exact quartiles shuffle each column's distinct values. Approximate ones shuffle only a sketch
    per task, and are within :data:`RANK_ERROR`.
    """
    finite_df = unpivoted_df.where(is_finite(F.col("value")))
    if not approximate:
        frequencies = finite_df.groupBy("position", "value").agg(
            F.count("*").alias("rows")
        )
        return exact_quantiles(frequencies, ["position"])
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / RANK_ERROR)
    )
    return finite_df.groupBy("position").agg(
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES))
    )


def describe(
    df: DataFrame, columns: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Return summary statistics from :func:`moments` together with the quartiles."""
    quartiles = with_feature_names(
        cell_quartiles(unpivot_numeric(df, columns), approximate), columns
    )
    return (
        moments(df, columns)
        .join(broadcast_column_summary(quartiles), "feature")
        .select(
            "feature", "n", "missing", "mean", "std", "minimum", *QUARTILES, "maximum"
        )
    )


def _non_missing_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_numeric(df, columns).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )


def _cardinality_kind(distinct_count: Column) -> Column:
    return (
        F.when(distinct_count == 0, "empty")
        .when(distinct_count == 1, "constant")
        .when(distinct_count == 2, "binary")
        .otherwise("many")
    )


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``distinct_values`` count, ignoring null and NaN, and ``kind``."""
    counts = (
        _non_missing_cells(df, columns)
        .groupBy("position")
        .agg(F.count_distinct("value").alias("distinct_values"))
    )
    profile = with_feature_names(counts, columns, counts=["distinct_values"])
    return profile.withColumn("kind", _cardinality_kind(F.col("distinct_values")))


def estimated_cardinality(
    df: DataFrame, columns: Sequence[str], sketch_bits: int = _SKETCH_BITS
) -> DataFrame:
    """Return each column's exact ``present`` count, ``distinct_estimate`` and ``kind``.

    The theta sketch keeps the smallest 2^bits hashes. Up to that many distinct values, the estimate
    and kind are exact. Beyond that, the estimate does not depend on row order or duplicates.
    """
    sketch = F.theta_sketch_agg("value", sketch_bits)
    estimates = (
        _non_missing_cells(df, columns)
        .groupBy("position")
        .agg(
            F.count("*").alias("present"),
            F.theta_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )
    profile = with_feature_names(
        estimates, columns, counts=["present", "distinct_estimate"]
    )
    return profile.withColumn("kind", _cardinality_kind(F.col("distinct_estimate")))


def classify_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Classify columns as empty, constant, binary or many-valued without a full distinct count."""
    return estimated_cardinality(df, columns, sketch_bits=4).select("feature", "kind")


def label_correlation(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Correlate each column with the label over complete pairs; ``place`` 1 is the strongest."""
    summary = (
        unpivot_numeric(df, columns, named(label).cast("double").alias("target"))
        .groupBy("position")
        .agg(*correlation_columns(F.col("value"), F.col("target")))
    )
    rank_window = Window.orderBy(F.abs("r").desc_nulls_last(), "feature")
    return with_feature_names(summary, columns, ["pairs"]).withColumn(
        "place", F.row_number().over(rank_window)
    )


def scaling_audit(scaled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each scaled column's mean and sample std, plus their extremes across all columns."""
    global_window = Window.partitionBy()
    return moments(scaled_df, columns).select(
        "feature",
        "n",
        "mean",
        "std",
        F.max(F.abs("mean")).over(global_window).alias("max_abs_mean"),
        F.min("std").over(global_window).alias("min_std"),
        F.max("std").over(global_window).alias("max_std"),
    )
