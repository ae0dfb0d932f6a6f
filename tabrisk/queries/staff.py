"""Profiling, data quality and preprocessing queries for the raw HR tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk import schema
from tabrisk.functions.columns import to_double_array, numeric_columns
from tabrisk.functions.missing import all_finite, all_present
from tabrisk.operators import join_audit, outliers, profile, quality, staff, statistics
from tabrisk.operators.encoding import IndicatorEncoder
from tabrisk.operators.scaling import Standardizer
from tabrisk.operators.sparse import LevelDictionary
from tabrisk.plans import level_effects as effects
from tabrisk.runtime.outputs import Outputs
from tabrisk.schema import EMPLOYEE_ID, HR_RECORD_SCHEMA, LABEL, MEASURES, NOMINALS
from tabrisk.sources import csv, extracts
from tabrisk.sources.hr import STAFF_TABLE, SURVEY_TABLES
from tabrisk.sources.tables import read_table, repartition_to_cores


def _read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAFF_TABLE)


def _read_surveys(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in SURVEY_TABLES]


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from the raw extracts and count its non-numeric values."""
    lines = repartition_to_cores(read_table(spark, data_dir, "hr_csv_lines"))
    validated_lines = extracts.validate_lines(lines, HR_RECORD_SCHEMA)
    return csv.profile_types(extracts.split_fields(validated_lines, HR_RECORD_SCHEMA))


def write_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the HR table as CSV with a header, then read it back."""
    outputs = Outputs(spark, output_dir)
    staff_df = _read_staff(spark, data_dir)
    outputs.export(STAFF_TABLE, staff_df)
    return csv.read_csv(spark, outputs.path(STAFF_TABLE), staff_df.schema)


def _collect_stage_row_counts(
    staff_df: DataFrame, surveys: list[DataFrame]
) -> dict[str, int]:
    return dict(
        _compute_stage_sizes(staff_df, surveys).select("stage", "row_count").collect()
    )


def _compute_stage_sizes(staff_df: DataFrame, surveys: list[DataFrame]) -> DataFrame:
    tables = dict(zip((STAFF_TABLE, *SURVEY_TABLES), (staff_df, *surveys), strict=True))
    return join_audit.stage_sizes(tables, EMPLOYEE_ID)


def enrich_with_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join the HR table to the employee and manager survey responses."""
    tables = _read_staff(spark, data_dir), _read_surveys(spark, data_dir)
    Outputs(spark, output_dir).note("row_counts", **_collect_stage_row_counts(*tables))
    return staff.enrich(*tables)


def minimise_staff_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return complete staff rows with a numeric label, dropping sensitive and constant columns."""
    tables = _read_staff(spark, data_dir), _read_surveys(spark, data_dir)
    counts = _collect_stage_row_counts(*tables)
    Outputs(spark, output_dir).note(
        "row_counts", **counts, dropped=counts["joined"] - counts["complete"]
    )
    return staff.drop_excluded_columns(staff.enrich_complete_staff(*tables))


def preparation_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, employees and missing values at the source, joined and complete-row stages."""
    return _compute_stage_sizes(
        _read_staff(spark, data_dir), _read_surveys(spark, data_dir)
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the HR table's columns with their types, roles and non-missing counts."""
    return profile.overview(_read_staff(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns of the joined staff table that have missing values."""
    tables = [_read_staff(spark, data_dir), *_read_surveys(spark, data_dir)]
    return join_audit.count_joined_missing(tables, EMPLOYEE_ID)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value in the label and nominal columns."""
    return profile.level_counts(_read_staff(spark, data_dir), [LABEL, *NOMINALS])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the label and of the columns expected to be constant."""
    return profile.distinct_levels(
        _read_staff(spark, data_dir), [*schema.CONSTANT_COLUMNS, LABEL]
    )


def attrition_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition percentage for each group in the sensitive columns."""
    is_leaver = F.col(LABEL) == schema.HR_ROLES.positive
    return profile.rate_by_level(
        _read_staff(spark, data_dir), schema.SENSITIVE_COLUMNS, is_leaver
    )


def scale_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the raw measures differ enough in scale to require standardization."""
    return quality.scale_disparity(
        statistics.moments(_read_staff(spark, data_dir), MEASURES)
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the numeric HR columns that have values outside their IQR bounds."""
    staff_df = _read_staff(spark, data_dir)
    return outliers.outlier_report(staff_df, numeric_columns(staff_df, EMPLOYEE_ID))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the measures to their IQR bounds."""
    measures_df = _read_staff(spark, data_dir).select(EMPLOYEE_ID, *MEASURES)
    return (
        outliers.OutlierCapper(inputCols=MEASURES)
        .fit(measures_df)
        .transform(measures_df)
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the nominal columns and list each row's active indicator names."""
    nominal_df = _read_staff(spark, data_dir).select(EMPLOYEE_ID, *NOMINALS)
    complete_df = nominal_df.where(
        all_present(nominal_df.schema[name] for name in NOMINALS)
    )
    encoder = IndicatorEncoder(inputCols=NOMINALS).fit(complete_df)
    Outputs(spark, output_dir).save_stage("encoder", encoder)
    return encoder.transform(complete_df).select(
        EMPLOYEE_ID,
        to_double_array(encoder.output_columns).alias("indicators"),
        encoder.active_names().alias("active"),
    )


def level_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each level of the nominal columns with its row count and indicator index."""
    return LevelDictionary.fit(_read_staff(spark, data_dir), NOMINALS).table


def sparse_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a sparse vector of measures and indicators per complete row, and save the levels."""
    df = _read_staff(spark, data_dir).select(EMPLOYEE_ID, *MEASURES, *NOMINALS)
    complete_df = df.where(
        all_present(df.schema[name] for name in NOMINALS) & all_finite(MEASURES)
    )
    dictionary = LevelDictionary.fit(complete_df, NOMINALS)
    dictionary.save(Outputs(spark, output_dir).path("levels"))
    return dictionary.assemble(complete_df, MEASURES)


def level_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the effect of each department, role, field and travel group on attrition odds."""
    return effects.level_effects(
        _read_staff(spark, data_dir), Outputs(spark, output_dir)
    )


def standardize_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the HR table's ordinal scores and measures to zero mean and unit variance."""
    columns = [*schema.HR_ORDINALS, *MEASURES]
    numeric_df = _read_staff(spark, data_dir).select(EMPLOYEE_ID, *columns)
    scaler = Standardizer(inputCols=columns).fit(numeric_df)
    Outputs(spark, output_dir).save_stage("scaler", scaler)
    return scaler.transform(numeric_df)
