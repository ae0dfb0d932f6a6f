"""Helpers for referencing and validating columns whose names come from data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return F.col(quoted(name))


def double_literal(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the given numeric columns into one ``array<double>``."""
    return F.expr(f"cast(array({', '.join(map(quoted, columns))}) as array<double>)")


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression. For a model's
    margin, that duplicates the whole encoding and scaling chain once per term.
    """
    return F.explode(F.array(expr))


def label_at(labels: Sequence[str], index: Column | str) -> Column:
    """Return the element of ``labels`` at a zero-based index."""
    return F.get(F.lit(list(labels)).cast("array<string>"), index)


def other_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def numeric_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def require_columns(
    columns: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError naming the table and columns if any ``required`` columns are missing."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")
