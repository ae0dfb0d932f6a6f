"""DuckDB SQL queries on the raw HR tables."""

from pyspark.sql.types import StructField

from tabrisk import schema
from tabrisk.queries.common_sql import comma_join, unpivot_sql, missing, standardized
from tabrisk.schema import HR_RECORD_SCHEMA, MEASURES, NOMINALS, ORDINALS

_HR_COLUMNS = HR_RECORD_SCHEMA.names
_JOINED_COLUMNS = [*_HR_COLUMNS, *schema.EMPLOYEE_ANSWERS, *schema.MANAGER_ANSWERS]
_NUMERIC = ["age", "employee_count", "standard_hours", *schema.HR_ORDINALS, *MEASURES]

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_IS_INTEGER = "regexp_full_match({0}, ' *[+-]?[0-9]+ *')"
_IS_DECIMAL = (
    r"regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)


def _levels_sql(
    columns: list[str], id_column: str = "", table: str = "general_data"
) -> str:
    unpivoted = unpivot_sql(table, repr(columns), id_column, "VARCHAR")
    return f"(SELECT name AS column_name, x AS level, kept FROM {unpivoted} WHERE NOT {missing('x')})"


def _level_dictionary_sql(table: str) -> str:
    order_by = f"list_position({list(NOMINALS)}, column_name), level"
    return f"""
        SELECT column_name, level, row_count,
               CASE WHEN is_kept THEN count_if(is_kept) OVER (ORDER BY {order_by})::INT - 1
               END AS indicator
        FROM (SELECT column_name, level, count(*) AS row_count,
                     level > min(level) OVER (PARTITION BY column_name) AS is_kept
              FROM {_levels_sql(list(NOMINALS), table=table)} GROUP BY column_name, level)
    """


def _iqr_fences_sql(columns: list[str]) -> str:
    return f"""(
        SELECT name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM {unpivot_sql("general_data", repr(columns))} WHERE isfinite(x) GROUP BY name
    )"""


def _stage_counts_sql(name: str, table: str, columns: list[str]) -> str:
    missing_per_row = " + ".join(f"{missing(column)}::INT" for column in columns)
    return f"""
        SELECT '{name}' AS stage, count(*) AS row_count, {len(columns)} AS column_count,
               count(DISTINCT employee_id) AS employees,
               coalesce(sum({missing_per_row}), 0)::BIGINT AS missing_cells
        FROM {table}
    """


def _cast_field_sql(position: int, field: StructField) -> str:
    name = field.name
    data_type = field.dataType.simpleString()
    raw_value = f"fields[{position}]"
    if data_type == "string":
        return f"CASE WHEN NOT {missing(raw_value)} THEN {raw_value} END AS {name}"
    is_number = (_IS_INTEGER if data_type == "bigint" else _IS_DECIMAL).format(
        raw_value
    )
    return (
        f"CASE WHEN {is_number} THEN try_cast({raw_value} AS {data_type}) END AS {name}"
    )


def _cap_column_sql(name: str) -> str:
    lower = f"(SELECT lower_fence FROM fences WHERE name = '{name}')"
    upper = f"(SELECT upper_fence FROM fences WHERE name = '{name}')"
    clipped = f"least(greatest({name}, {lower}), {upper})"
    # Avoid isnan here: DuckDB would evaluate it from Parquet statistics, which exclude NaN.
    return f"CASE WHEN NOT {missing(name)} THEN {clipped} END AS {name}"


_EXTRACT_FIELDS = f"""
    SELECT line_id,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
    FROM hr_csv_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'employee_id')
      AND regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN},){{1,{len(_HR_COLUMNS)}}}')
"""

EXTRACT_RECORDS = f"""
    SELECT {comma_join(_cast_field_sql(n, field) for n, field in enumerate(HR_RECORD_SCHEMA, 1))},
           line_id
    FROM ({_EXTRACT_FIELDS})
"""

INFER_CSV_TYPES = f"""
    WITH cells AS (
        SELECT unnest({_HR_COLUMNS}) AS column_name, unnest(fields) AS x FROM ({_EXTRACT_FIELDS})
    ), kinds AS (
        SELECT column_name,
               CASE WHEN {missing("x")} THEN 'missing'
                    WHEN {_IS_INTEGER.format("x")}
                         AND try_cast(x AS BIGINT) IS NOT NULL THEN 'integer'
                    WHEN {_IS_DECIMAL.format("x")} THEN 'decimal' ELSE 'text' END AS kind
        FROM cells
    ), counts AS (
        SELECT column_name, count(*) FILTER (kind = 'missing') AS missing,
               count(*) FILTER (kind = 'integer') AS integers,
               count(*) FILTER (kind = 'decimal') AS decimals,
               count(*) FILTER (kind = 'text') AS texts
        FROM kinds GROUP BY ALL
    )
    SELECT column_name, list_position({_HR_COLUMNS}, column_name) AS position,
           CASE WHEN texts > 0 THEN 'string' WHEN integers > 0 AND decimals = 0 THEN 'bigint'
                ELSE 'double' END AS inferred_type,
           missing, integers, decimals, texts
    FROM counts
"""

WRITE_CSV_ROUND_TRIP = f"""
    SELECT {comma_join(f"CASE WHEN NOT {missing(c)} THEN {c} END AS {c}" for c in _HR_COLUMNS)}
    FROM general_data
"""

ENRICH_WITH_SURVEYS = """
    SELECT * FROM general_data
    LEFT JOIN employee_survey_data USING (employee_id)
    LEFT JOIN manager_survey_data USING (employee_id)
"""

_COMPLETE_ROWS = f"""(
    SELECT * FROM ({ENRICH_WITH_SURVEYS}) WHERE NOT ({" OR ".join(map(missing, _JOINED_COLUMNS))})
)"""

MINIMISE_STAFF_TABLE = f"""
    SELECT employee_id, {comma_join(NOMINALS + ORDINALS + MEASURES)},
           CASE attrition WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS attrition
    FROM {_COMPLETE_ROWS}
"""

PREPARATION_ROW_COUNTS = "UNION ALL".join(
    [
        _stage_counts_sql("general_data", "general_data", _HR_COLUMNS),
        _stage_counts_sql(
            "employee_survey_data",
            "employee_survey_data",
            schema.EMPLOYEE_SURVEY_SCHEMA.names,
        ),
        _stage_counts_sql(
            "manager_survey_data",
            "manager_survey_data",
            schema.MANAGER_SURVEY_SCHEMA.names,
        ),
        _stage_counts_sql("joined", f"({ENRICH_WITH_SURVEYS})", _JOINED_COLUMNS),
        _stage_counts_sql("complete", _COMPLETE_ROWS, _JOINED_COLUMNS),
    ]
)

TABLE_OVERVIEW = f"""
    SELECT name AS column_name, list_position({_HR_COLUMNS}, name) AS position,
           {[field.dataType.simpleString() for field in HR_RECORD_SCHEMA]}[position] AS data_type,
           CASE WHEN name = 'employee_id' THEN 'key' WHEN name = 'attrition' THEN 'label'
                WHEN name IN {schema.SENSITIVE_COLUMNS} THEN 'sensitive'
                WHEN name IN {schema.CONSTANT_COLUMNS} THEN 'constant'
                WHEN name IN {ORDINALS} THEN 'ordinal'
                WHEN name IN {NOMINALS} THEN 'nominal' ELSE 'continuous' END AS role,
           role IN ('ordinal', 'continuous') AS scalable, row_count, present
    FROM (SELECT name, count(*) AS row_count, count(*) FILTER (NOT {missing("x")}) AS present
          FROM {unpivot_sql("general_data", "*", cast="VARCHAR")} GROUP BY name)
"""

MISSING_PROFILE = f"""
    SELECT name AS column_name, count(*) AS missing_cells,
           (sum(count(*)) OVER ())::BIGINT AS total_missing
    FROM {unpivot_sql(f"({ENRICH_WITH_SURVEYS})", "*", cast="VARCHAR")}
    WHERE {missing("x")} GROUP BY name
"""

VALUE_COUNTS = f"""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share,
           row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, level)::INT AS place
    FROM (SELECT column_name, level, count(*) AS row_count
          FROM {_levels_sql(["attrition", *NOMINALS])} GROUP BY ALL)
"""

DISTINCT_VALUES = f"""
    SELECT DISTINCT column_name, level FROM {_levels_sql([*schema.CONSTANT_COLUMNS, "attrition"])}
"""

ATTRITION_RATE_BY_GROUP = f"""
    SELECT column_name, level, count(*) AS row_count, count(*) FILTER (kept = 'Yes') AS leavers,
           100 * leavers / row_count AS leaver_pct
    FROM {_levels_sql(list(schema.SENSITIVE_COLUMNS), "attrition")} GROUP BY column_name, level
"""

SCALE_DISPARITY = f"""
    SELECT first(name ORDER BY std DESC, name) AS widest,
           first(name ORDER BY std, name) AS narrowest,
           max(std) AS widest_std, min(std) AS narrowest_std,
           CASE WHEN min(std) > 0 THEN max(std) / min(std)
                WHEN max(std) > 0 THEN 'inf' END AS ratio,
           coalesce(ratio > 100, false) AS flagged
    FROM (SELECT name, stddev_samp(x) AS std FROM {unpivot_sql("general_data", repr(list(MEASURES)))}
          WHERE isfinite(x) GROUP BY name HAVING count(*) > 1)
"""

IQR_OUTLIERS = f"""
    SELECT name AS column_name, lower_fence, upper_fence, count(*) AS outliers,
           100 * count(*) / (SELECT count(*) FROM general_data) AS outlier_pct,
           (sum(count(*)) OVER ())::BIGINT AS total_outliers
    FROM {unpivot_sql("general_data", repr(_NUMERIC))} JOIN {_iqr_fences_sql(_NUMERIC)} USING (name)
    WHERE NOT isnan(x) AND (x < lower_fence - 1e-9 OR x > upper_fence + 1e-9)
    GROUP BY name, lower_fence, upper_fence
"""

CAP_OUTLIERS = f"""
    WITH fences AS {_iqr_fences_sql(list(MEASURES))}
    SELECT employee_id, {comma_join(map(_cap_column_sql, MEASURES))} FROM general_data
"""


def with_indicators(table: str) -> str:
    """Build a subquery adding ``indicators`` and ``active`` to a table with no missing nominals."""
    indicator_names = " || ".join(
        f"['{name}_' || level FOR level IN list_sort(list(DISTINCT {name}))[2:]]"
        for name in NOMINALS
    )
    row_levels = comma_join(f"'{name}_' || {name}" for name in NOMINALS)
    return f"""(
        SELECT * EXCLUDE (names, own), [list_contains(own, n)::DOUBLE FOR n IN names] AS indicators,
               [n FOR n IN names IF list_contains(own, n)] AS active
        FROM (SELECT *, [{row_levels}] AS own, (SELECT {indicator_names} FROM {table}) AS names FROM {table})
    )"""


_ROWS_WITH_NOMINALS = (
    f"(SELECT * FROM general_data WHERE NOT ({' OR '.join(map(missing, NOMINALS))}))"
)

ONE_HOT_ENCODE = f"SELECT employee_id, indicators, active FROM {with_indicators(_ROWS_WITH_NOMINALS)}"

LEVEL_DICTIONARY = _level_dictionary_sql("general_data")

SPARSE_FEATURES = f"""
    WITH filled AS MATERIALIZED (
        SELECT *, row_number() OVER () AS line FROM {_ROWS_WITH_NOMINALS}
        WHERE len([x FOR x IN [{comma_join(MEASURES)}] IF isfinite(x)]) = {len(MEASURES)}
    ), dictionary AS ({_level_dictionary_sql("filled")}), entries AS (
        SELECT kept AS line, list_position({list(MEASURES)}, name) - 1 AS place, x
        FROM {unpivot_sql("filled", repr(list(MEASURES)), "line")} WHERE x <> 0
        UNION ALL
        SELECT kept, indicator + {len(MEASURES)}, 1
        FROM {_levels_sql(list(NOMINALS), "line", "filled")} JOIN dictionary USING (column_name, level)
        WHERE indicator IS NOT NULL
    )
    SELECT employee_id, (SELECT count(indicator) + {len(MEASURES)} FROM dictionary) AS size,
           coalesce(places, []) AS indices, coalesce(amounts, []) AS "values"
    FROM filled LEFT JOIN (
        SELECT line, list(place ORDER BY place) AS places, list(x ORDER BY place) AS amounts
        FROM entries GROUP BY line
    ) USING (line)
"""

STANDARDIZE_MEASURES = f"""
    SELECT employee_id, {comma_join(map(standardized, schema.HR_ORDINALS + MEASURES))} FROM general_data
"""
