"""Attendance queries: arrival times and hours worked, derived from badge data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.scores import encode_label
from tabrisk.operators import attendance, statistics
from tabrisk.plans.attendance_store import FeatureStore, refresh
from tabrisk.plans.sheet_times import convert_sheets
from tabrisk.runtime.outputs import Outputs
from tabrisk.runtime.storage import checkpoint
from tabrisk.schema import BADGE_FEATURES, LABEL
from tabrisk.sources.hr import SHEET_TABLES, STAFF_TABLE
from tabrisk.sources.tables import read_table


def _read_sheets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in SHEET_TABLES]


def unpivot_badge_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the arrival sheet to one row per employee and date, keeping the raw values."""
    return attendance.unpivot_sheet(read_table(spark, data_dir, "in_time"))


def badge_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and unparseable cells per sheet and date to audit parsing losses."""
    arrivals, departures = (
        attendance.audit_cells(sheet).select(F.lit(name).alias("sheet"), "*")
        for name, sheet in zip(SHEET_TABLES, _read_sheets(spark, data_dir), strict=True)
    )
    return arrivals.union(departures)


def infer_time_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count matching cells per sheet and time format; each sheet is parsed with its best match."""
    sheets = dict(zip(SHEET_TABLES, _read_sheets(spark, data_dir), strict=True))
    return convert_sheets(sheets, Outputs(spark, output_dir)).votes


def daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival, departure, arrival hour and hours worked per employee and date."""
    return attendance.with_hours(attendance.join_sheets(*_read_sheets(spark, data_dir)))


def attendance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a year of badge timestamps into three features per employee."""
    return attendance.sheet_features(*_read_sheets(spark, data_dir))


def attendance_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the three badge features across all employees."""
    return statistics.describe(
        checkpoint(attendance_features(spark, data_dir)), BADGE_FEATURES
    )


def hours_by_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average arrival times and hours worked by attrition label."""
    staff = read_table(spark, data_dir, STAFF_TABLE).withColumn(
        LABEL, encode_label(F.col(LABEL))
    )
    return attendance.hours_by_label(staff, attendance_features(spark, data_dir), LABEL)


def swipe_attendance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three badge features from swipe events."""
    daily_df = attendance.aggregate_swipes_by_day(
        read_table(spark, data_dir, "badge_swipes")
    )
    return attendance.features(attendance.compute_day_totals(daily_df))


def refresh_attendance_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load last year's sheets, then monthly swipes, into the store and return its features."""
    store = FeatureStore(spark, Outputs(spark, output_dir).folder)
    store.add_sheets(*_read_sheets(spark, data_dir))
    refresh(store, read_table(spark, data_dir, "badge_swipes"))
    return store.read()
