"""Attendance features from badge data: arrival time mean and standard deviation, and mean hours.

Badge data comes as two wide sheets (an ID, then one column per date) or as a long-format swipe log.
Both are aggregated to the same per-employee *totals*. Totals are additive, so they can be merged
across sources and loads, and they are sufficient to compute the features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions import times
from tabrisk.functions.columns import named, quoted, require_columns
from tabrisk.functions.missing import is_missing
from tabrisk.operators.cells import broadcast_column_summary
from tabrisk.operators.joins import balanced_join, broadcast_if_small, never_broadcast
from tabrisk.operators.time_formats import resolve_time_format, count_format_matches
from tabrisk.runtime.storage import checkpoint
from tabrisk.schema import BADGE_FEATURES, EMPLOYEE_ID
from tabrisk.sources.tables import is_columnar

DAY_KEY = (EMPLOYEE_ID, "work_date")

# Pass as the time pattern to infer each sheet's format from its cell values.
INFER = "infer"

# Count of days with an arrival, sum and sum of squares of the arrival minute, count of days with
# both times, and seconds worked on those days. All are doubles to avoid overflow.
TOTALS = ("arrival_days", "minutes", "squared_minutes", "worked_days", "worked_seconds")

# Whole-stage codegen only applies to scans of up to 100 columns, so columnar sheets are read in
# chunks of a quarter of a working year.
_DAYS_PER_CHUNK = 66

# IDs that would produce more row pairs than this are hot keys and are aggregated without the join.
_MAX_PAIRS = 64

# Time patterns of the arrival and departure sheets.
_Patterns = tuple[str | None, str | None]


def get_date_columns(
    arrivals: DataFrame, departures: DataFrame | None = None
) -> list[str]:
    """Return all arrival columns after the first, checking that ``departures`` has them too."""
    date_cols = arrivals.columns[1:]
    if not date_cols:
        raise ValueError("the badge sheet has no date columns")
    if departures is not None:
        require_columns(departures.columns[1:], date_cols, "the departure sheet")
    return date_cols


def _employee_id_column(sheet: DataFrame) -> Column:
    return named(sheet.columns[0]).alias(EMPLOYEE_ID)


def _work_date(date_cols: Sequence[str]) -> Column:
    date_literals = ", ".join(
        f"date'{times.parse_column_date(name)}'" for name in date_cols
    )
    return F.expr(f"array({date_literals})[int(day)] as work_date")


def _split_date_chunks(sheet: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Split each row into date chunks, each with a ``cells`` array starting at ``first_day``."""

    def build_cell_array(names: Sequence[str]) -> Column:
        elements_sql = ", ".join(f"string({quoted(name)})" for name in names)
        return F.expr(f"array({elements_sql}) as cells")

    starts = list(range(0, len(date_cols), _DAYS_PER_CHUNK))
    if is_columnar(sheet):
        chunks = (
            sheet.select(
                _employee_id_column(sheet),
                F.lit(day).alias("first_day"),
                build_cell_array(date_cols[day:][:_DAYS_PER_CHUNK]),
            )
            for day in starts
        )
        return reduce(DataFrame.union, chunks)
    return (
        sheet.select(_employee_id_column(sheet), build_cell_array(date_cols))
        .select(EMPLOYEE_ID, F.explode(F.lit(starts)).alias("first_day"), "cells")
        .withColumn("cells", F.slice("cells", F.col("first_day") + 1, _DAYS_PER_CHUNK))
    )


def _explode_days(chunks: DataFrame, cells: Column | str = "cells") -> DataFrame:
    """Explode chunks to one row per ``cell``, with ``day`` as its index in the date columns."""
    return chunks.select(
        EMPLOYEE_ID, "first_day", F.posexplode(cells).alias("offset", "cell")
    ).select(EMPLOYEE_ID, (F.col("first_day") + F.col("offset")).alias("day"), "cell")


def _resolve_pattern(
    sheet: DataFrame, pattern: str | None, sheet_name: str = "the sheet"
) -> str | None:
    return (
        resolve_time_format(count_sheet_format_matches(sheet).collect(), sheet_name)
        if pattern == INFER
        else pattern
    )


def _resolve_patterns(
    arrivals: DataFrame, departures: DataFrame, pattern: str | None
) -> _Patterns:
    arrival_pattern = _resolve_pattern(arrivals, pattern, "the arrival sheet")
    return arrival_pattern, _resolve_pattern(departures, pattern, "the departure sheet")


def _join_and_unpivot(
    arrivals: DataFrame,
    departures: DataFrame,
    patterns: _Patterns,
    join_fn: Callable = DataFrame.join,
) -> DataFrame:
    arrivals = arrivals.withColumnRenamed("cells", "came")
    departures = departures.withColumnRenamed("cells", "left")
    joined = join_fn(arrivals, never_broadcast(departures), [EMPLOYEE_ID, "first_day"])
    return _explode_days(joined, F.arrays_zip("came", "left")).select(
        EMPLOYEE_ID,
        "day",
        times.parse_time(F.col("cell.came"), patterns[0]).alias("arrival"),
        times.parse_time(F.col("cell.left"), patterns[1]).alias("departure"),
    )


def unpivot_sheet(sheet: DataFrame) -> DataFrame:
    """Unpivot a sheet to one row per input row and date, with the raw value in ``cell``."""
    date_cols = get_date_columns(sheet)
    return _explode_days(_split_date_chunks(sheet, date_cols)).select(
        EMPLOYEE_ID, _work_date(date_cols), "cell"
    )


def count_sheet_format_matches(sheet: DataFrame) -> DataFrame:
    """Count the cells in a sheet's date columns that match each known time format."""
    return count_format_matches(
        _explode_days(_split_date_chunks(sheet, get_date_columns(sheet)))
    )


def parse_sheet_times(sheet: DataFrame, pattern: str | None = INFER) -> DataFrame:
    """Unpivot a sheet and parse each cell into ``time``, which is null if parsing fails.

    By default, the format that matches the most cells is used. A tie raises an error.
    """
    parsed_time = times.parse_time(F.col("cell"), _resolve_pattern(sheet, pattern))
    return unpivot_sheet(sheet).withColumn("time", parsed_time).drop("cell")


def audit_cells(sheet: DataFrame, pattern: str | None = None) -> DataFrame:
    """Count a sheet's valid (``times``), ``missing`` and ``unreadable`` cells per date."""
    date_cols = get_date_columns(sheet)
    pattern = _resolve_pattern(sheet, pattern)
    cells = _explode_days(_split_date_chunks(sheet, date_cols))
    counts = cells.groupBy("day").agg(
        F.count("*").alias("cells"),
        F.count(times.parse_time(F.col("cell"), pattern)).alias("times"),
        F.count_if(is_missing(cells.schema["cell"])).alias("missing"),
    )
    date_spine = sheet.sparkSession.range(len(date_cols), numPartitions=1).toDF("day")
    counts = date_spine.join(broadcast_column_summary(counts), "day", "left").fillna(0)
    unreadable = F.col("cells") - F.col("times") - F.col("missing")
    return counts.select(
        _work_date(date_cols), "times", "missing", unreadable.alias("unreadable")
    )


def join_sheets(
    arrivals: DataFrame, departures: DataFrame, pattern: str | None = None
) -> DataFrame:
    """Join the sheets on ID, returning ``arrival`` and ``departure`` per date and matched row pair.

    Joining before unpivoting shuffles a few rows per employee instead of hundreds.
    """
    date_cols = get_date_columns(arrivals, departures)
    join_fn = partial(balanced_join, fan_out=min(len(date_cols), _DAYS_PER_CHUNK))
    patterns = _resolve_patterns(arrivals, departures, pattern)
    days = _join_and_unpivot(
        _split_date_chunks(arrivals, date_cols),
        _split_date_chunks(departures, date_cols),
        patterns,
        join_fn,
    )
    return days.select(EMPLOYEE_ID, _work_date(date_cols), "arrival", "departure")


def with_hours(days: DataFrame) -> DataFrame:
    """Add each day's ``arrival_hour`` and ``work_hours``."""
    arrival = F.col("arrival")
    departure = F.col("departure")
    return days.withColumns(
        {
            "arrival_hour": times.decimal_hour(arrival),
            "work_hours": times.hours_between(arrival, departure),
        }
    )


def aggregate_sheet_totals(
    arrivals: DataFrame, departures: DataFrame, pattern: str | None = None
) -> DataFrame:
    """Compute totals over the rows of :func:`join_sheets`, in linear time even for hot keys."""
    date_cols = get_date_columns(arrivals, departures)
    patterns = _resolve_patterns(arrivals, departures, pattern)
    chunked_sheets = [
        _split_date_chunks(sheet, date_cols) for sheet in (arrivals, departures)
    ]
    arrival_counts, departure_counts = (
        sheet.groupBy(_employee_id_column(sheet)).count()
        for sheet in (arrivals, departures)
    )
    hot_keys = checkpoint(
        arrival_counts.toDF(EMPLOYEE_ID, "came")
        .join(departure_counts.toDF(EMPLOYEE_ID, "left"), EMPLOYEE_ID)
        .where(F.col("came") > _MAX_PAIRS / F.col("left"))
        .select(EMPLOYEE_ID)
    )
    num_hot_keys = hot_keys.count()
    if not num_hot_keys:
        return compute_day_totals(_join_and_unpivot(*chunked_sheets, patterns))
    hot_keys = broadcast_if_small(hot_keys, num_hot_keys)
    unskewed = (
        sheet.join(hot_keys, EMPLOYEE_ID, "left_anti") for sheet in chunked_sheets
    )
    skewed = (
        sheet.join(hot_keys, EMPLOYEE_ID, "left_semi") for sheet in chunked_sheets
    )
    return compute_day_totals(_join_and_unpivot(*unskewed, patterns)).union(
        _aggregate_without_pairing(*skewed, patterns)
    )


def _aggregate_without_pairing(
    arrivals: DataFrame, departures: DataFrame, patterns: _Patterns
) -> DataFrame:
    """Derive totals from per-sheet sums, which Spark partially aggregates before the shuffle. This
    avoids building the a * d pairs per date of an ID with a arrival rows and d departure rows.
    """

    def to_events(chunks: DataFrame, is_arrival: bool) -> DataFrame:
        pattern = patterns[0] if is_arrival else patterns[1]
        seconds = times.epoch_seconds(times.parse_time(F.col("cell"), pattern))
        return _explode_days(chunks).withColumns(
            {"is_arrival": F.lit(is_arrival), "second": seconds}
        )

    is_arrival = F.col("is_arrival")
    arrival = F.when(is_arrival, F.col("second"))
    departure = F.when(~is_arrival, F.col("second"))
    minute = F.pmod(F.floor(arrival / 60), F.lit(24 * 60)).cast("double")
    num_pairs = F.count(arrival).cast("double") * F.count(departure)
    num_departure_rows = F.count_if(~is_arrival)
    daily_totals = (
        to_events(arrivals, True)
        .union(to_events(departures, False))
        .groupBy(EMPLOYEE_ID, "day")
        .agg(
            (F.count(arrival).cast("double") * num_departure_rows).alias(
                "arrival_days"
            ),
            (F.sum(minute) * num_departure_rows).alias("minutes"),
            (F.sum(minute * minute) * num_departure_rows).alias("squared_minutes"),
            num_pairs.alias("worked_days"),
            (num_pairs * (F.avg(departure) - F.avg(arrival))).alias("worked_seconds"),
        )
    )
    return sum_totals(daily_totals)


def aggregate_swipes_by_day(swipes: DataFrame) -> DataFrame:
    """Return the earliest ``in`` swipe and the latest ``out`` swipe per employee and work date.

    Min and max are partially aggregated before the shuffle, so even a heavily shared badge adds
    only one row per task and day.
    """
    direction = F.col("direction")
    swiped_at = F.col("swiped_at")
    is_valid = (
        F.col(EMPLOYEE_ID).isNotNull()
        & swiped_at.isNotNull()
        & direction.isin("in", "out")
    )
    return merge_days(
        swipes.where(is_valid).select(
            *DAY_KEY,
            F.when(direction == "in", swiped_at).alias("arrival"),
            F.when(direction == "out", swiped_at).alias("departure"),
        )
    )


def merge_days(days: DataFrame) -> DataFrame:
    """Merge records for the same employee and work date. The merge is idempotent."""
    return days.groupBy(*DAY_KEY).agg(
        F.min("arrival").alias("arrival"), F.max("departure").alias("departure")
    )


def compute_day_totals(days: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate daily records into per-employee totals. A ``weight`` of -1 retracts a record."""
    arrival = F.col("arrival")
    minute = (F.hour(arrival) * 60 + F.minute(arrival)).cast("double")
    duration = times.seconds_between(arrival, F.col("departure"))
    measures = (
        minute.isNotNull(),
        minute,
        minute * minute,
        duration.isNotNull(),
        duration,
    )
    return sum_totals(
        days.select(
            EMPLOYEE_ID,
            *(
                (measure.cast("double") * weight).alias(name)
                for name, measure in zip(TOTALS, measures, strict=True)
            ),
        )
    )


def sum_totals(totals: DataFrame) -> DataFrame:
    """Sum partial totals per employee."""
    return totals.groupBy(EMPLOYEE_ID).agg(
        *(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in TOTALS)
    )


def with_features(totals: DataFrame) -> DataFrame:
    """Add the mean and sample standard deviation of the arrival hour, and the mean hours worked."""
    days = F.col("arrival_days")
    minutes = F.col("minutes")
    variance_numerator = F.greatest(
        days * F.col("squared_minutes") - minutes * minutes, F.lit(0.0)
    )
    hours = F.col("worked_seconds") / times.SECONDS_PER_HOUR
    return totals.withColumns(
        {
            "avg_arrival_time": F.try_divide(minutes, days) / 60,
            "std_arrival_time": F.sqrt(
                F.try_divide(variance_numerator, days * (days - 1))
            )
            / 60,
            "avg_work_hours": F.try_divide(hours, "worked_days"),
        }
    )


def features(totals: DataFrame) -> DataFrame:
    """Return ``arrival_days`` and the three features per employee, null where undefined."""
    return (
        with_features(totals)
        .withColumn("arrival_days", F.col("arrival_days").try_cast("long"))
        .drop(*TOTALS[1:])
    )


def sheet_features(
    arrivals: DataFrame, departures: DataFrame, pattern: str | None = None
) -> DataFrame:
    """Compute the three attendance features for each employee present in both sheets."""
    return features(aggregate_sheet_totals(arrivals, departures, pattern)).drop(
        "arrival_days"
    )


def hours_by_label(
    staff: DataFrame, badge_features: DataFrame, label_col: str
) -> DataFrame:
    """Average the badge features per class of a staff table whose ``label_col`` is 1, 0 or null."""
    # Pre-aggregate by ID so that heavily duplicated IDs do not skew the join.
    employee_counts = (
        staff.where(named(label_col).isNotNull())
        .groupBy(EMPLOYEE_ID, named(label_col))
        .agg(F.count("*").alias("rows"))
    )

    def count_non_null(name: str) -> Column:
        return F.sum(F.when(F.col(name).isNotNull(), F.col("rows")).otherwise(0))

    return (
        employee_counts.join(badge_features, EMPLOYEE_ID, "left")
        .groupBy(named(label_col))
        .agg(
            F.sum("rows").alias("staff"),
            count_non_null("avg_arrival_time").alias("with_badges"),
            *(
                F.try_divide(
                    F.sum(F.col(name) * F.col("rows")), count_non_null(name)
                ).alias(name)
                for name in BADGE_FEATURES
            ),
        )
    )
