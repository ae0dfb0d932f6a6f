"""Queries that apply a scaler and linear classifiers from another team's coefficient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import other_columns
from tabrisk.functions.scores import apply_threshold, sigmoid
from tabrisk.models.bundle import check_features
from tabrisk.models.coefficients import TermTable, most_influential, weights_by_model
from tabrisk.operators import statistics
from tabrisk.schema import EMPLOYEE_ID, RECORD_COLUMNS
from tabrisk.sources.tables import read_table


def _read_records_and_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TermTable]:
    terms = TermTable.of(read_table(spark, data_dir, "saved_model"))
    return read_table(spark, data_dir, "new_employees"), terms


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new record with both classifiers; scores are null if a feature is not finite."""
    records, terms = _read_records_and_terms(spark, data_dir)
    check_features(terms.features, other_columns(records, *RECORD_COLUMNS))
    margins = records.withColumns(
        {"log_odds": terms.margin("logistic"), "svm_margin": terms.margin("svm")}
    )
    return margins.select(
        "record_id",
        EMPLOYEE_ID,
        sigmoid(F.col("log_odds")).alias("logistic_probability"),
        apply_threshold(F.col("log_odds"), 0).alias("logistic_prediction"),
        "svm_margin",
        apply_threshold(F.col("svm_margin"), 0).alias("svm_prediction"),
    )


def scaling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close the saved scaler brings new records to zero mean and unit variance."""
    records, terms = _read_records_and_terms(spark, data_dir)
    scaler = terms.scaler(other_columns(records, *RECORD_COLUMNS))
    return statistics.scaling_audit(scaler.transform(records), scaler.getInputCols())


def rank_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's top 15 features by absolute coefficient, with effect direction."""
    return most_influential(
        weights_by_model(read_table(spark, data_dir, "saved_model"))
    )
