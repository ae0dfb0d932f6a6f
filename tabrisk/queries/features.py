"""Profiling and data quality queries to run on the prepared table before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import to_double_array, other_columns
from tabrisk.operators import copies, outliers, profile, quality, statistics
from tabrisk.runtime.storage import checkpoint
from tabrisk.schema import LABEL, ROW_ID
from tabrisk.sources.tables import read_table


def _load_prepared_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    df = read_table(spark, data_dir, "prepared_data")
    return df, other_columns(df, ROW_ID, LABEL)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows by row ID."""
    df, feature_cols = _load_prepared_data(spark, data_dir)
    first_rows = profile.preview(df, ROW_ID)
    return first_rows.select(
        ROW_ID, to_double_array(feature_cols).alias("features"), LABEL
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class distribution and flag an imbalance that calls for resampling."""
    df, _ = _load_prepared_data(spark, data_dir)
    return profile.class_balance(df, LABEL)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's count, mean, standard deviation, min, max and exact quartiles."""
    return statistics.describe(*_load_prepared_data(spark, data_dir)).drop("missing")


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's min, max and sketch-based approximate quartiles."""
    summary = statistics.describe(
        *_load_prepared_data(spark, data_dir), approximate=True
    )
    return summary.drop("missing", "mean", "std")


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact distinct count and flag constant or binary features."""
    return statistics.cardinality(*_load_prepared_data(spark, data_dir))


def cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's distinct count and flag constant or binary features."""
    return statistics.estimated_cardinality(*_load_prepared_data(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by absolute correlation with attrition."""
    return statistics.label_correlation(*_load_prepared_data(spark, data_dir), LABEL)


def _summarize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feature_summary(*_load_prepared_data(spark, data_dir), LABEL)


def top_correlations(
    spark: SparkSession, data_dir: str, size: int = quality.NUM_STRONGEST_CORRELATIONS
) -> DataFrame:
    """Return the top ``size`` features, ranked by absolute correlation with attrition."""
    return quality.strongest_correlations(_summarize_features(spark, data_dir), size)


def correlation_extremes(
    spark: SparkSession, data_dir: str, size: int = quality.NUM_EXTREME_CORRELATIONS
) -> DataFrame:
    """Rank the features with the highest and the lowest correlation with attrition separately."""
    extremes = quality.extreme_correlations(
        checkpoint(_summarize_features(spark, data_dir)), size
    )
    return extremes.orderBy("extreme", "place")


def lowest_variance(
    spark: SparkSession, data_dir: str, size: int = quality.NUM_LOWEST_VARIANCES
) -> DataFrame:
    """Rank the lowest-variance features, which give a model the least information."""
    return quality.lowest_variances(_summarize_features(spark, data_dir), size)


def infinite_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that contain infinite values, with a count for each."""
    summary = statistics.moments(*_load_prepared_data(spark, data_dir))
    return summary.where(F.col("infinite") > 0).select("feature", "infinite")


def iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per feature using IQR bounds from approximate quartiles."""
    counts = outliers.outlier_counts(
        *_load_prepared_data(spark, data_dir), approximate=True
    )
    return counts.drop("outlier_pct")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that duplicate an earlier row on all features and the label."""
    df, feature_cols = _load_prepared_data(spark, data_dir)
    return copies.find_duplicate_rows(df, [*feature_cols, LABEL], ROW_ID)


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data quality issues to review before training; the result is empty if none exist."""
    return quality.quality_issues(*_load_prepared_data(spark, data_dir), LABEL)
