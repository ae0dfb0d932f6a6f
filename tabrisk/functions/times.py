"""Badge timestamp helpers: parsing, time of day and duration. All timestamps are timezone-naive."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600

# Formats that can be inferred from cell values. The T is a literal character.
TIME_FORMATS = tuple(
    f"{date_format}HH:mm{seconds}"
    for date_format in ("yyyy-MM-dd ", "yyyy-MM-ddT", "dd/MM/yyyy ", "MM/dd/yyyy ")
    for seconds in ("", ":ss")
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_COLUMN_DATE_PATTERN = re.compile(r"(\d{4})\D?(\d\d)\D?(\d\d)")


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse a string column as a timestamp, returning null for invalid values.

    By default, values must match ``yyyy-MM-dd HH:mm:ss`` exactly, since a date-only value would
    otherwise parse as a midnight arrival. Pass ``time_format`` for sheets in other formats.
    """
    if time_format is None:
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if time_format in TIME_FORMATS:
        return parse_time_strict(text, time_format)
    options = {"timestampNTZFormat": time_format, "sep": "\x1f"}
    return F.from_csv(text, "time timestamp_ntz", options)["time"]


def parse_time_strict(text: Column, time_format: str) -> Column:
    """Parse with one of :data:`TIME_FORMATS`, returning null for inexact or invalid values."""

    def extract_field(field: str) -> Column:
        return F.substring(text, time_format.index(field) + 1, len(field))

    regex = re.sub("[yMdHms]", "[0-9]", time_format.replace("yyyy", "(?!0000)yyyy"))
    matches_format = (F.octet_length(text) == len(time_format)) & text.rlike(
        rf"\A{regex}\z"
    )
    date_part = F.concat_ws(
        "-", extract_field("yyyy"), extract_field("MM"), extract_field("dd")
    )
    time_part = extract_field(time_format[time_format.index("HH") :])
    return F.when(
        matches_format, F.concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz")
    )


def decimal_hour(timestamp: Column) -> Column:
    """Return the time of day as hour + minute / 60, ignoring seconds."""
    return F.hour(timestamp) + F.minute(timestamp) / 60


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds. Unlike ``timestampdiff``, ignores session timezone DST."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since 1970-01-01, without timezone conversion."""
    return seconds_between(F.expr("timestamp_ntz'1970-01-01 00:00:00'"), timestamp)


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional hours, including seconds. The result may be negative."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def parse_column_date(name: str) -> datetime.date:
    """Parse the date from a column name such as ``d2023_01_02`` or ``2023-01-02``."""
    match = _COLUMN_DATE_PATTERN.search(name)
    if not match:
        raise ValueError(f"the column name {name!r} holds no date")
    return datetime.date(*map(int, match.groups()))
