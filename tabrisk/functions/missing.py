"""Column expressions for handling missing and non-finite values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tabrisk.functions.columns import quoted

# Missing-value markers that spreadsheets and statistics packages write to CSV exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MISSING_TOKENS_SQL = "(" + ", ".join(f"'{token}'" for token in MISSING_TOKENS) + ")"


def _missing_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return f"({name} is null or {name} in {MISSING_TOKENS_SQL})"
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({name} is null or isnan({name}))"
    return f"({name} is null)"


def is_missing(field: StructField) -> Column:
    """Check for null, NaN or an exact match in ``MISSING_TOKENS``. Infinity is not missing."""
    return F.expr(_missing_sql(field))


def missing_as_null(field: StructField) -> Column:
    """Replace all missing values in the column with null."""
    return F.expr(f"if({_missing_sql(field)}, null, {quoted(field.name)})")


def missing_cells(fields: Iterable[StructField]) -> Column:
    """Count the missing values in each row across the given fields."""
    return F.expr(" + ".join(f"int({_missing_sql(field)})" for field in fields) or "0")


def all_present(fields: Iterable[StructField]) -> Column:
    """Check that no field is missing, using predicates that Spark can push down individually."""
    return F.expr(
        " and ".join(f"not {_missing_sql(field)}" for field in fields) or "true"
    )


def is_finite(number: Column) -> Column:
    """Check whether a number is finite, returning null for null input.

    The comparison also rejects NaN, because Spark orders NaN above infinity.
    """
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def finite_sql(name: str) -> str:
    """Return :func:`is_finite` as SQL, for building expressions over many columns in one call."""
    return f"abs(double({quoted(name)})) < double('inf')"


def all_finite(columns: Sequence[str]) -> Column:
    """Check that all the given columns hold finite numbers. Never returns null."""
    predicates = (
        f"{quoted(name)} is not null and {finite_sql(name)}" for name in columns
    )
    return F.expr(" and ".join(predicates) or "true")
