"""The profiling and data quality queries on the prepared table in DuckDB SQL."""

from tabrisk.queries.common_sql import SUMMARY_STATS_OF_X, unpivot_sql

FEATURE_COLUMNS = "* EXCLUDE (row_id, attrition)"
FEATURE_CELLS = unpivot_sql("prepared_data", FEATURE_COLUMNS, "attrition")

_FINITE_CELLS = (
    f"(SELECT name, kept, CASE WHEN isfinite(x) THEN x END AS x FROM {FEATURE_CELLS})"
)

PREVIEW_ROWS = f"""
    SELECT row_id, list_value(*COLUMNS({FEATURE_COLUMNS})) AS features, attrition
    FROM prepared_data ORDER BY row_id LIMIT 5
"""

CLASS_BALANCE = """
    SELECT count(*) AS row_count, count(*) FILTER (attrition = 0) AS stayers,
           count(*) FILTER (attrition = 1) AS leavers,
           100 * stayers / nullif(row_count, 0) AS stayer_pct,
           100 * leavers / nullif(row_count, 0) AS leaver_pct,
           stayers / nullif(leavers, 0) AS ratio, coalesce(ratio > 3, false) AS imbalanced
    FROM prepared_data
"""

DESCRIBE_NUMERIC = f"""
    SELECT name AS feature, count(x) AS n, {SUMMARY_STATS_OF_X} FROM {_FINITE_CELLS} GROUP BY name
"""

CARDINALITY_PROFILE = f"""
    SELECT name AS feature, count(DISTINCT x) FILTER (NOT isnan(x)) AS distinct_values,
           coalesce(['empty', 'constant', 'binary'][distinct_values + 1], 'many') AS kind
    FROM {FEATURE_CELLS} GROUP BY name
"""

TARGET_CORRELATION = f"""
    SELECT *, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature)::INT AS place
    FROM (SELECT name AS feature, count(x + kept) AS pairs, nullif(corr(x, kept), 'nan') AS r
          FROM {_FINITE_CELLS} GROUP BY name)
"""

_NON_NULL_CORRELATIONS = (
    f"(SELECT feature, r FROM ({TARGET_CORRELATION}) WHERE r IS NOT NULL)"
)


def _rank_sql(order_by: str) -> str:
    return f"row_number() OVER (ORDER BY {order_by}, feature)::INT AS place"


TOP_CORRELATIONS = f"""
    SELECT {_rank_sql("abs(r) DESC")}, feature, abs(r) AS strength FROM {_NON_NULL_CORRELATIONS}
    QUALIFY place <= 10
"""

CORRELATION_EXTREMES = f"""
    SELECT 'highest' AS extreme, {_rank_sql("r DESC")}, * FROM {_NON_NULL_CORRELATIONS} QUALIFY place <= 5
    UNION ALL SELECT 'lowest', {_rank_sql("r")}, * FROM {_NON_NULL_CORRELATIONS} QUALIFY place <= 5
"""

LOWEST_VARIANCE = f"""
    SELECT {_rank_sql("variance")}, * FROM (
        SELECT name AS feature, var_samp(x) AS variance FROM {_FINITE_CELLS}
        GROUP BY name HAVING count(x) > 1
    ) QUALIFY place <= 5
"""

INFINITE_COLUMNS = f"""
    SELECT name AS feature, count(*) AS infinite FROM {FEATURE_CELLS} WHERE isinf(x) GROUP BY name
"""

DUPLICATE_ROWS = """
    SELECT row_id, min(row_id) OVER copies AS first_row_id, count(*) OVER copies AS group_size
    FROM (SELECT row_id, list_value(*COLUMNS(* EXCLUDE (row_id))) AS cells FROM prepared_data)
    WINDOW copies AS (PARTITION BY [coalesce(x + 0, 'nan') FOR x IN cells])
    QUALIFY row_id > first_row_id
"""

QUALITY_ISSUES = f"""
    SELECT 'constant' AS issue, feature AS subject, 1::DOUBLE AS amount
    FROM ({CARDINALITY_PROFILE}) WHERE distinct_values = 1
    UNION ALL SELECT 'infinite', * FROM ({INFINITE_COLUMNS})
    UNION ALL SELECT 'duplicates', 'table', count(*) FROM ({DUPLICATE_ROWS}) HAVING count(*) > 0
    UNION ALL SELECT 'scale', 'table', coalesce(max(std) / nullif(min(std), 0), 'inf')
              FROM ({DESCRIBE_NUMERIC}) HAVING max(std) > 100 * min(std)
"""
