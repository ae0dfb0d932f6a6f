"""Tests for sheet timestamp format inference. All values, valid or malformed, are synthetic."""

from datetime import date, datetime

import pytest

from tabrisk.operators import attendance
from tabrisk.operators.time_formats import TimeFormatError, count_format_matches
from tabrisk.plans.sheet_times import convert_sheets
from tabrisk.sources.tables import create_local_df
from tests.support import to_sorted_rows


def make_sheet(spark, *cells):
    schema = "id long, d2024_03_04 string, d2024_03_13 string, d2024_03_14 string"
    return create_local_df(spark, [(1, *cells)], schema)


def test_format_counts_include_only_exact_and_valid_timestamps(spark):
    valid_cells = [
        "0001-01-01 00:00",
        "9999-12-31T23:59:59",
        "29/02/2024 08:00",
        "01/02/2024 08:00",
    ]
    invalid_cells = [
        "0000-01-01 00:00",
        "29/02/2023 08:00",
        "2024-01-01 24:00",
        "2024-01-01 08:00:60",
    ]
    invalid_cells += ["2024-01-01t08:00", "2024-01-01 08:00\n", "1/2/2024 8:00", None]
    invalid_cells += ["\N{FULLWIDTH DIGIT TWO}024-01-01 08:00"]
    cells_df = create_local_df(
        spark, [[cell] for cell in valid_cells + invalid_cells], "cell string"
    )
    match_counts = count_format_matches(cells_df).collect()
    assert len(match_counts) == 8
    assert {row.time_format: row[1:] for row in match_counts if row.cells} == {
        "yyyy-MM-dd HH:mm": (1, *[datetime(1, 1, 1)] * 2, False),
        "yyyy-MM-ddTHH:mm:ss": (1, *[datetime(9999, 12, 31, 23, 59, 59)] * 2, False),
        "dd/MM/yyyy HH:mm": (
            2,
            datetime(2024, 2, 1, 8),
            datetime(2024, 2, 29, 8),
            True,
        ),
        "MM/dd/yyyy HH:mm": (1, *[datetime(2024, 1, 2, 8)] * 2, False),
    }
    assert (
        to_sorted_rows(count_format_matches(cells_df.limit(0)).drop("time_format"))
        == [(0, None, None, False)] * 8
    )


def test_format_inference_is_per_sheet_and_opt_in(spark):
    day_first_df = make_sheet(
        spark, "04/03/2024 08:30", "13/03/2024 09:30", "2024-03-14 07:00:00"
    )
    month_first_df = make_sheet(
        spark, "03/04/2024 16:30:00", "03/13/2024 18:30:00", "NA"
    )
    features = attendance.sheet_features(
        day_first_df, month_first_df, attendance.INFER
    ).first()
    assert (features.avg_arrival_time, features.avg_work_hours) == (9.0, 8.5)
    assert (
        attendance.sheet_features(day_first_df, month_first_df).first().avg_arrival_time
        == 7.0
    )


def test_rejects_sheets_with_ambiguous_or_unrecognized_format(spark, outputs, tmp_path):
    sheets = {
        "clear": make_sheet(spark, "04/03/2024 08:30", "13/03/2024 09:30", "late"),
        "tied": make_sheet(spark, "04/03/2024 08:30", "NA", None),
        "blank": make_sheet(spark, "NA", "NA", None),
    }
    conversion = convert_sheets(sheets, outputs)
    assert conversion.votes.count() == 24 and set(conversion.refused) == {
        "tied",
        "blank",
    }
    assert "no cell" in conversion.refused["blank"] and not (tmp_path / "tied").exists()
    assert to_sorted_rows(spark.read.parquet(outputs.path("clear"))) == [
        (1, date(2024, 3, 4), datetime(2024, 3, 4, 8, 30)),
        (1, date(2024, 3, 13), datetime(2024, 3, 13, 9, 30)),
        (1, date(2024, 3, 14), None),
    ]
    with pytest.raises(
        TimeFormatError, match="dd/MM/yyyy HH:mm and MM/dd/yyyy HH:mm fit 1 cells"
    ):
        attendance.parse_sheet_times(sheets["tied"])
