"""Infer a column's timestamp format by counting the values that each known format parses.

A single value is often ambiguous: 03/04/2024 matches two formats. Across a whole sheet, days after
the 12th match only one of them, and occasional values in other formats are outnumbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabrisk.functions.times import TIME_FORMATS, parse_time_strict


class TimeFormatError(ValueError):
    """Raised when no timestamp format matches, or several tie for the most matches."""


def count_format_matches(df: DataFrame, column: str = "cell") -> DataFrame:
    """Return the match count (``cells``) and ``earliest`` and ``latest`` time per ``time_format``.
    ``chosen`` flags the format with strictly the most matches. Each task shuffles only one row.
    """
    parsed_cols = [f"as_{i}" for i in range(len(TIME_FORMATS))]
    parsed_df = df.select(
        *(parse_time_strict(F.col(column), fmt) for fmt in TIME_FORMATS)
    ).toDF(*parsed_cols)
    format_stats = [
        F.struct(
            F.lit(time_format).alias("time_format"),
            F.count(name).alias("cells"),
            F.min(name).alias("earliest"),
            F.max(name).alias("latest"),
            (
                F.count(name)
                > F.greatest(*(F.count(c) for c in parsed_cols if c != name))
            ).alias("chosen"),
        )
        for name, time_format in zip(parsed_cols, TIME_FORMATS, strict=True)
    ]
    return parsed_df.agg(F.array(*format_stats).alias("votes")).select(
        F.inline("votes")
    )


def resolve_time_format(format_stats: Sequence[Row], source_name: str) -> str:
    """Return the best format from collected :func:`count_format_matches` rows.

    Raises :class:`TimeFormatError` if no format matches or the best formats are tied.
    """
    max_matches = max(row.cells for row in format_stats)
    best_formats = [row.time_format for row in format_stats if row.cells == max_matches]
    if not max_matches:
        raise TimeFormatError(
            f"no cell of {source_name} is a time in a known format; name its pattern"
        )
    if len(best_formats) > 1:
        tie_detail = f"{' and '.join(best_formats)} fit {max_matches} cells each"
        raise TimeFormatError(
            f"{source_name} is ambiguous: {tie_detail}; name its pattern"
        )
    return best_formats[0]
