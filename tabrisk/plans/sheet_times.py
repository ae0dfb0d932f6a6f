"""Parse badge sheets whose timestamp format is not specified."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tabrisk.operators import attendance
from tabrisk.operators.time_formats import TimeFormatError, resolve_time_format
from tabrisk.runtime.concurrency import run_together
from tabrisk.runtime.outputs import Outputs
from tabrisk.sources.tables import create_local_df

_VOTES_SCHEMA = (
    "sheet string, time_format string, cells long,"
    " earliest timestamp_ntz, latest timestamp_ntz, chosen boolean"
)


@dataclass(frozen=True)
class ConversionResult:
    """Match counts per sheet and format (``votes``) and sheet rejection reasons (``refused``)."""

    votes: DataFrame
    refused: dict[str, str]


def convert_sheets(
    sheets: Mapping[str, DataFrame], outputs: Outputs
) -> ConversionResult:
    """Infer each sheet's format and write its parsed times to a Parquet table of the same name.

    Sheets with no single best format are rejected, since guessing could swap days and months.
    """
    rejection_reasons = {}

    def convert_sheet(name: str, sheet_df: DataFrame) -> list[tuple]:
        format_stats = attendance.count_sheet_format_matches(sheet_df).collect()
        try:
            time_format = resolve_time_format(format_stats, f"the sheet {name}")
        except TimeFormatError as exc:
            rejection_reasons[name] = str(exc)
        else:
            outputs.store(name, attendance.parse_sheet_times(sheet_df, time_format))
        return [(name, *row) for row in format_stats]

    stats_per_sheet = run_together(
        outputs.spark, [partial(convert_sheet, *entry) for entry in sheets.items()]
    )
    stats_df = create_local_df(
        outputs.spark, [row for rows in stats_per_sheet for row in rows], _VOTES_SCHEMA
    )
    outputs.report(time_formats=stats_df)
    outputs.note(
        "conversion",
        converted=[n for n in sheets if n not in rejection_reasons],
        refused=rejection_reasons,
    )
    return ConversionResult(stats_df, rejection_reasons)
