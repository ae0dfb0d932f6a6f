import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tabrisk.functions.times import parse_time
from tabrisk.operators import attendance
from tests.support import assert_same_rows, to_sorted_rows

DATES = ["2024-01-01", "2024-01-02", "2024-01-03"]


def make_sheet(spark, rows):
    """Build a sheet with an ID and one column per date, prefixing times with the column's date."""
    dated_rows = [
        (
            employee_id,
            *(f"{day} {c}" if ":" in (c or "") else c for day, c in zip(DATES, cells)),
        )
        for employee_id, *cells in rows
    ]
    return spark.createDataFrame(
        dated_rows, "id long, a string, b string, c string"
    ).toDF("id", *DATES)


@pytest.fixture(scope="module")
def sheets(spark):
    arrivals = [
        (1, "09:00:00", "09:30:59", "NA"),
        (2, "10:00:00", "11:00:00", "junk"),
        (3, "22:00:00", "NA", "NA"),
        (4, "NA", None, "NA"),
        (5, "08:00:00", "NA", "NA"),
        (None, "08:00:00", "NA", "NA"),
    ]
    departures = [
        (1, "17:00:00", "18:30:59", "NA"),
        (2, "17:30:00", "NA", "17:00:00"),
        (3, "06:00:00", "NA", "NA"),
        (4, "NA", "NA", "NA"),
        (None, "16:00:00", "NA", "NA"),
    ]
    return make_sheet(spark, arrivals), make_sheet(spark, departures)


def test_features_for_regular_partial_night_shift_and_absent_employees(sheets):
    assert_same_rows(
        attendance.sheet_features(*sheets),
        [
            (1, 9.25, math.sqrt(0.125), 8.5),
            (2, 10.5, math.sqrt(0.5), 7.5),
            (3, 22.0, None, -16.0),
            (4, None, None, None),
        ],
    )


def test_hot_key_features_match_aggregation_over_joined_rows(spark):
    in_rows = [
        (7, f"08:{n:02d}:30", "NA" if n % 3 else f"09:{n:02d}:00", "NA")
        for n in range(20)
    ]
    out_rows = [
        (7, "NA" if n % 4 else f"16:{n:02d}:01", f"17:00:{n:02d}", "NA")
        for n in range(15)
    ]
    dup_rows = [(8, "07:00:00", "NA", "NA"), (8, "07:30:00", "NA", "NA")]
    arrivals = make_sheet(spark, in_rows + dup_rows)
    departures = make_sheet(spark, out_rows + dup_rows)
    joined_df = attendance.with_hours(attendance.join_sheets(arrivals, departures))
    expected_df = joined_df.groupBy("employee_id").agg(
        F.avg("arrival_hour"), F.stddev_samp("arrival_hour"), F.avg("work_hours")
    )
    assert joined_df.count() == (20 * 15 + 2 * 2) * 3
    assert_same_rows(attendance.sheet_features(arrivals, departures), expected_df)


def test_missing_departure_date_column_raises(sheets):
    arrivals, departures = sheets
    with pytest.raises(
        ValueError, match="departure sheet lacks required columns: 2024-01-03"
    ):
        attendance.sheet_features(arrivals, departures.drop("2024-01-03"))


def test_date_columns_are_matched_by_name_not_position(sheets):
    arrivals, departures = sheets
    reversed_df = departures.select("id", *reversed(DATES))
    assert_same_rows(
        attendance.join_sheets(arrivals, reversed_df), attendance.join_sheets(*sheets)
    )


def test_audit_counts_every_cell(sheets):
    assert_same_rows(
        attendance.audit_cells(sheets[0]),
        [
            (date(2024, 1, 1), 5, 1, 0),
            (date(2024, 1, 2), 2, 4, 0),
            (date(2024, 1, 3), 0, 5, 1),
        ],
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2023-02-30 09:00:00",
        "2023-01-02T09:00:00",
        "2023-01-02 09:00",
        "2023-01-02",
    ]
    invalid += [" 2023-01-02 09:00:00", "2023-01-02 09:00:00\n", "2023-01-02 24:00:00"]
    invalid += ["2023-01-02 09:00:60", "0000-01-01 00:00:00", "2023-1-2 9:00:00"]
    df = spark.createDataFrame(
        [(text,) for text in [*invalid, "2024-02-29 23:59:59"]], ["c"]
    )
    parsed_df = df.select(parse_time(F.col("c")).alias("time")).dropna()
    assert to_sorted_rows(parsed_df) == [(datetime(2024, 2, 29, 23, 59, 59),)]


def test_parse_time_supports_custom_format(spark):
    df = spark.createDataFrame([("02/01/2023, 09:05",), ("NA",), (None,)], ["c"])
    parsed_df = df.select(parse_time(F.col("c"), "dd/MM/yyyy, HH:mm"))
    assert to_sorted_rows(parsed_df) == [
        (None,),
        (None,),
        (datetime(2023, 1, 2, 9, 5),),
    ]


def test_features_ignore_dst_transition_in_session_timezone(spark):
    arrivals = spark.createDataFrame(
        [(1, "2024-03-31 02:30:00")], ["id", "d2024_03_31"]
    )
    departures = spark.createDataFrame(
        [(1, "2024-03-31 08:30:00")], ["id", "d2024_03_31"]
    )
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert_same_rows(
            attendance.sheet_features(arrivals, departures), [(1, 2.5, None, 6.0)]
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
