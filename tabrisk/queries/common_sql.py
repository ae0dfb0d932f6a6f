"""Shared DuckDB SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable

from tabrisk.functions.missing import MISSING_TOKENS_SQL


def comma_join(names: Iterable[str]) -> str:
    return ", ".join(names)


def missing(name: str) -> str:
    """Build a missing-value predicate for any column type; NaN casts to a missing-value token."""
    return f"({name} IS NULL OR {name}::VARCHAR IN {MISSING_TOKENS_SQL})"


def unpivot_sql(
    table: str, columns: str, id_col: str = "", cast: str = "DOUBLE"
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of column ``name`` and value ``x``."""
    return f"""(
        SELECT * FROM (SELECT {id_col or "NULL"} AS kept, COLUMNS({columns})::{cast} FROM {table})
        UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (kept))))
    )"""


def standardized(name: str) -> str:
    finite_expr = f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
    return f"""({finite_expr} - avg({finite_expr}) OVER ())
        / coalesce(nullif(stddev_pop({finite_expr}) OVER (), 0), 1) AS {name}"""


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


SUMMARY_STATS_OF_X = """
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
"""
