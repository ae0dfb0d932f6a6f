"""Pre-training data quality checks for numeric tables, and a combined quality and profile report."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.columns import named
from tabrisk.operators import statistics
from tabrisk.operators.cells import (
    with_feature_names,
    unpivot_numeric,
    broadcast_column_summary,
)
from tabrisk.operators.copies import count_duplicate_rows
from tabrisk.operators.profile import class_balance
from tabrisk.runtime.storage import checkpoint

# Above this ratio of standard deviations, one feature can dominate distances and penalties.
MAX_SCALE_RATIO = 100

NUM_STRONGEST_CORRELATIONS = 10
NUM_EXTREME_CORRELATIONS = 5
NUM_LOWEST_VARIANCES = 5


def scale_disparity(moments: DataFrame) -> DataFrame:
    """Return one row comparing the features with the largest and smallest ``std``."""
    max_std = F.col("widest_std")
    min_std = F.col("narrowest_std")
    ratio = F.when(min_std > 0, max_std / min_std).when(max_std > 0, math.inf)
    return (
        moments.where(F.col("std").isNotNull())
        .agg(
            F.min(F.struct(-F.col("std"), "feature"))["feature"].alias("widest"),
            F.min(F.struct("std", "feature"))["feature"].alias("narrowest"),
            F.max("std").alias("widest_std"),
            F.min("std").alias("narrowest_std"),
        )
        .withColumn("ratio", ratio)
        .withColumn(
            "flagged", F.coalesce(F.col("ratio") > MAX_SCALE_RATIO, F.lit(False))
        )
    )


def feature_summary(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's moments, missing/infinite counts and label correlation in one scan."""
    value = F.col("value")
    summary = (
        unpivot_numeric(
            df, feature_cols, named(label_col).cast("double").alias("target")
        )
        .groupBy("position")
        .agg(
            *statistics.moment_columns(value),
            *statistics.defect_columns(value),
            *statistics.correlation_columns(value, F.col("target")),
        )
    )
    return with_feature_names(
        summary, feature_cols, counts=["n", "missing", "infinite", "pairs"]
    )


def feature_profile(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Join :func:`feature_summary` with each cardinality ``kind`` and checkpoint it for reuse."""
    cardinality = broadcast_column_summary(
        statistics.classify_cardinality(df, feature_cols)
    )
    return checkpoint(
        feature_summary(df, feature_cols, label_col).join(cardinality, "feature")
    )


def _report_entry(
    section: str,
    item: Column | str,
    amount: Column | int,
    condition: Column | bool = True,
):
    entry = F.struct(
        F.lit(section).alias("section"),
        F.lit(item).alias("item"),
        F.lit(amount).cast("double").alias("amount"),
    )
    return F.when(F.lit(condition), entry)


def _explode_entries(df: DataFrame, *entries: Column) -> DataFrame:
    return df.select(F.inline(F.array_compact(F.array(*entries))))


def quality_issues(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return one row per issue: constant features, infinities, duplicates and scale disparity."""
    profile = feature_profile(df, feature_cols, label_col)
    feature = F.col("feature")
    infinite_count = F.col("infinite")
    duplicate_count = F.col("surplus")
    issues = [
        _explode_entries(
            profile,
            _report_entry("constant", feature, 1, F.col("kind") == "constant"),
            _report_entry("infinite", feature, infinite_count, infinite_count > 0),
        ),
        _explode_entries(
            count_duplicate_rows(df, [*feature_cols, label_col]),
            _report_entry("duplicates", "table", duplicate_count, duplicate_count > 0),
        ),
        _explode_entries(
            scale_disparity(profile),
            _report_entry("scale", "table", F.col("ratio"), F.col("flagged")),
        ),
    ]
    return reduce(DataFrame.union, issues).toDF("issue", "subject", "amount")


def _top_features(
    profile: DataFrame, metric: Column, top_n: int, largest: bool
) -> DataFrame:
    """Return ``place``, ``feature`` and the metric for the ``top_n`` features, ignoring nulls."""
    metric_df = profile.select("feature", metric)
    value = F.col(metric_df.columns[1])
    rank = F.row_number().over(
        Window.orderBy(value.desc() if largest else value, "feature")
    )
    ranked_df = metric_df.where(value.isNotNull()).select(
        rank.alias("place"), *metric_df.columns
    )
    return ranked_df.where(F.col("place") <= top_n).orderBy("place")


def strongest_correlations(
    profile: DataFrame, top_n: int = NUM_STRONGEST_CORRELATIONS
) -> DataFrame:
    """Return the features with the largest absolute correlation, reported as ``strength``."""
    return _top_features(profile, F.abs("r").alias("strength"), top_n, largest=True)


def extreme_correlations(
    profile: DataFrame, top_n: int = NUM_EXTREME_CORRELATIONS
) -> DataFrame:
    """Return the features with "highest" and "lowest" signed correlation, tagged in ``extreme``."""
    highest, lowest = (
        _top_features(profile, F.col("r"), top_n, largest).select(
            F.lit(extreme).alias("extreme"), "*"
        )
        for extreme, largest in (("highest", True), ("lowest", False))
    )
    return highest.union(lowest)


def lowest_variances(
    profile: DataFrame, top_n: int = NUM_LOWEST_VARIANCES
) -> DataFrame:
    """Return the features with the smallest ``variance``."""
    return _top_features(
        profile, (F.col("std") * F.col("std")).alias("variance"), top_n, largest=False
    )


def _rankings(profile: DataFrame) -> list[DataFrame]:
    """Build report rows for the strongest, highest and lowest correlations and lowest variances."""
    return [
        strongest_correlations(profile).select(
            F.lit("correlation"), "feature", "strength"
        ),
        extreme_correlations(profile).drop("place"),
        lowest_variances(profile).select(F.lit("low_variance"), "feature", "variance"),
    ]


def data_report(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Build a training table's full profile as rows of ``section``, ``item`` and ``amount``."""
    profile = feature_profile(df, feature_cols, label_col)
    feature = F.col("feature")
    kind = F.col("kind")
    duplicate_count = F.col("surplus")
    invalid_value_entries = [
        _report_entry(name, feature, F.col(name), F.col(name) > 0)
        for name in ("missing", "infinite")
    ]
    sections = [
        _explode_entries(
            class_balance(df, label_col),
            _report_entry("shape", "rows", F.col("row_count")),
            _report_entry("shape", "columns", len(feature_cols) + 1),
            _report_entry("class", "0", F.col("stayers")),
            _report_entry("class", "1", F.col("leavers")),
            _report_entry("class", "ratio", F.col("ratio")),
            _report_entry("issue", "imbalance", F.col("ratio"), F.col("imbalanced")),
        ),
        _explode_entries(statistics.moments(df, [label_col]), *invalid_value_entries),
        _explode_entries(
            profile,
            *invalid_value_entries,
            _report_entry("mean", feature, F.col("mean")),
            _report_entry("std", feature, F.col("std")),
            _report_entry("min", feature, F.col("minimum")),
            _report_entry("max", feature, F.col("maximum")),
            _report_entry("constant", feature, 1, kind == "constant"),
            _report_entry("binary", feature, 2, kind == "binary"),
        ),
        *_rankings(profile),
        _explode_entries(
            count_duplicate_rows(df, [*feature_cols, label_col]),
            _report_entry("issue", "duplicates", duplicate_count, duplicate_count > 0),
        ),
        _explode_entries(
            scale_disparity(profile),
            _report_entry("issue", "scale", F.col("ratio"), F.col("flagged")),
        ),
    ]
    return reduce(DataFrame.union, sections)
