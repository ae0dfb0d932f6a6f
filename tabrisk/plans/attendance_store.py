"""Maintain badge features incrementally, without reprocessing historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.operators import attendance
from tabrisk.runtime.concurrency import run_together
from tabrisk.runtime.storage import child
from tabrisk.schema import BADGE_FEATURES, EMPLOYEE_ID
from tabrisk.sources.keyed_table import BUCKET, KeyedTable, get_bucket_column

_DAYS_SCHEMA = (
    "employee_id long, work_date date, arrival timestamp_ntz, departure timestamp_ntz"
)
_SHEETS_LOAD = "sheets"


def _swipes_to_days(swipes_df: DataFrame) -> DataFrame:
    return attendance.with_hours(attendance.aggregate_swipes_by_day(swipes_df))


def _merge_days(rows: DataFrame) -> DataFrame:
    return attendance.with_hours(attendance.merge_days(rows))


class DayStore:
    """Daily arrival, departure and work hours per employee, partitioned by date."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType.fromDDL(f"{_DAYS_SCHEMA}, work_hours double")
        self.table = KeyedTable(
            spark,
            child(folder, "days"),
            schema,
            attendance.DAY_KEY,
            "work_date",
            _merge_days,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def add_swipes(self, load_id: str, swipes_df: DataFrame) -> None:
        self.table.upsert(load_id, _swipes_to_days(swipes_df))


class FeatureStore:
    """Badge features per employee, stored with the running totals they are derived from.

    Daily records are stored too. When a late-arriving swipe changes one, its old values are
    subtracted from the totals and its new values are added, so the cost of a load depends on the
    dates it touches rather than on the full history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        measures_ddl = ", ".join(
            f"{name} double" for name in (*attendance.TOTALS, *BADGE_FEATURES)
        )
        schema = StructType.fromDDL(f"employee_id long, {measures_ddl}, {BUCKET} int")
        self._bucket = get_bucket_column(spark, child(folder, "features"), EMPLOYEE_ID)
        self.table = KeyedTable(
            spark, child(folder, "features"), schema, [EMPLOYEE_ID], BUCKET, self._merge
        )
        self.days = DayStore(spark, folder)

    def read(self) -> DataFrame:
        arrival_days = F.col("arrival_days").cast("long").alias("arrival_days")
        return self.table.read().select(EMPLOYEE_ID, arrival_days, *BADGE_FEATURES)

    def add_sheets(self, arrivals_df: DataFrame, departures_df: DataFrame) -> None:
        """Ingest the badge sheets unless they have already been loaded."""
        self.table.recover()
        if not self.table.has(_SHEETS_LOAD):
            totals_df = attendance.aggregate_sheet_totals(arrivals_df, departures_df)
            self.table.upsert(_SHEETS_LOAD, self._as_features(totals_df))

    def add_swipes(self, load_id: str, swipes_df: DataFrame) -> None:
        """Ingest door swipes idempotently: replayed loads and duplicate swipes have no effect."""
        self._catch_up()
        self.days.table.receive(load_id, _swipes_to_days(swipes_df))
        self._catch_up()

    def _as_features(self, totals_df: DataFrame) -> DataFrame:
        return attendance.with_features(totals_df).withColumn(BUCKET, self._bucket)

    def _merge(self, rows: DataFrame) -> DataFrame:
        return self._as_features(attendance.sum_totals(rows))

    def _catch_up(self) -> None:
        """Propagate pending daily loads to the totals, including any left by an interrupted run.

        The daily table may only be compacted afterwards, as that discards its pre-load state.
        """
        for table in (self.table, self.days.table):
            table.recover()
        for load_id in self.days.table.waiting():
            if not self.table.has(load_id):
                self.table.receive(
                    load_id, self._as_features(self._change_in_totals(load_id))
                )
        run_together(
            self.table.spark, [self.table.fold_if_due, self.days.table.fold_if_due]
        )

    def _change_in_totals(self, load_id: str) -> DataFrame:
        changes_df = self.days.table.changes(load_id)
        snapshot_df = self.days.table.before(load_id)
        before_df = snapshot_df.join(changes_df, list(attendance.DAY_KEY), "left_semi")
        after_df = _merge_days(before_df.unionByName(changes_df)).select(
            *before_df.columns
        )
        signed_df = after_df.withColumn("sign", F.lit(1)).union(
            before_df.withColumn("sign", F.lit(-1))
        )
        return attendance.compute_day_totals(signed_df, F.col("sign"))


def refresh(store: FeatureStore, swipes_df: DataFrame) -> None:
    """Update the store from a swipe log, with one load per ``logged_at`` month.

    Each load ID combines the month with an order-independent hash of its swipes. A month that has
    gained rows or continues in another file is therefore loaded; only identical loads are skipped.
    """
    logged_at = F.col("logged_at")
    hash_expr = F.sum(
        F.xxhash64(*attendance.DAY_KEY, "direction", "swiped_at").cast("decimal(38)")
    )
    for month, content_hash in sorted(
        swipes_df.groupBy(F.trunc(logged_at, "month")).agg(hash_expr).collect()
    ):
        start, end = (
            F.add_months(F.lit(month), n).cast("timestamp_ntz") for n in (0, 1)
        )
        month_df = swipes_df.where((start <= logged_at) & (logged_at < end))
        store.add_swipes(
            f"swipes-{month:%Y-%m}-{int(content_hash) % (1 << 64):016x}", month_df
        )
