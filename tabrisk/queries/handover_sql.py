"""The queries on the externally trained model in DuckDB SQL."""

from tabrisk.queries.common_sql import unpivot_sql, safe_divide_sql
from tabrisk.schema import NOMINALS

_SCALED_CELLS = f"""(
    SELECT kept AS record_id, term, logistic_weight, svm_weight,
           CASE WHEN isfinite(x) THEN (x - center) / coalesce(nullif(spread, 0), 1) END AS z
    FROM {unpivot_sql("new_employees", "* EXCLUDE (record_id, employee_id, as_of)", "record_id")}
    JOIN saved_model ON term = name
)"""


def _margin_sql(weight_col: str) -> str:
    intercept = f"(SELECT {weight_col} FROM saved_model WHERE term = 'intercept')"
    return f"CASE WHEN count(z) = count(*) THEN {intercept} + sum({weight_col} * z ORDER BY term) END"


SCORE_SAVED_MODEL = f"""
    SELECT record_id, employee_id, 1 / (1 + exp(-log_odds)) AS logistic_probability,
           (log_odds > 0)::INT AS logistic_prediction, svm_margin,
           (svm_margin > 0)::INT AS svm_prediction
    FROM new_employees JOIN (
        SELECT record_id, {_margin_sql("logistic_weight")} AS log_odds,
               {_margin_sql("svm_weight")} AS svm_margin
        FROM {_SCALED_CELLS} GROUP BY record_id
    ) USING (record_id)
"""

SCALING_AUDIT = f"""
    SELECT *, max(abs(mean)) OVER () AS max_abs_mean, min(std) OVER () AS min_std,
           max(std) OVER () AS max_std
    FROM (SELECT term AS feature, count(z) AS n, avg(z) AS mean, stddev_samp(z) AS std
          FROM {_SCALED_CELLS} GROUP BY term)
"""

RANK_COEFFICIENTS = """
    SELECT model, row_number() OVER largest::INT AS place, term AS feature, coefficient,
           CASE WHEN coefficient > 0 THEN 'raises' WHEN coefficient < 0 THEN 'lowers'
                ELSE 'none' END AS effect
    FROM (SELECT term, unnest(['logistic', 'svm']) AS model,
                 unnest([logistic_weight, svm_weight]) AS coefficient
          FROM saved_model WHERE term <> 'intercept')
    WINDOW largest AS (PARTITION BY model ORDER BY abs(coefficient) DESC, term)
    QUALIFY place <= 15
"""

# SQL equivalent of running plans.reevaluation.reevaluate on the prepared table.
SEGMENT_METRICS = f"""
    WITH cells AS (
        SELECT kept AS row_id, *,
               CASE WHEN isfinite(x) THEN (x - center) / coalesce(nullif(spread, 0), 1) END AS z
        FROM {unpivot_sql("prepared_data", "* EXCLUDE (row_id, attrition)", "row_id")}
        JOIN saved_model ON term = name
    ),
    margins AS (
        SELECT row_id, unnest(['logistic', 'svm']) AS model,
               unnest([{_margin_sql("logistic_weight")}, {_margin_sql("svm_weight")}]) AS margin
        FROM cells GROUP BY row_id
    ),
    levels AS (
        SELECT * FROM cells JOIN unnest({list(NOMINALS)}) AS listed(nominal)
        ON starts_with(name, nominal || '_')
    ),
    members AS (
        SELECT row_id, 'all' AS segment FROM prepared_data
        UNION ALL SELECT row_id, name FROM levels WHERE x = 1
        UNION ALL SELECT row_id, nominal || '_other' FROM levels
                  GROUP BY row_id, nominal HAVING NOT bool_or(x = 1)
    )
    SELECT model, segment,
           count(*) FILTER (attrition = 0 AND margin <= 0) AS tn,
           count(*) FILTER (attrition = 0 AND margin > 0) AS fp,
           count(*) FILTER (attrition = 1 AND margin <= 0) AS fn,
           count(*) FILTER (attrition = 1 AND margin > 0) AS tp,
           {safe_divide_sql("tp", "tp + fp")} AS precision, {safe_divide_sql("tp", "tp + fn")} AS recall,
           {safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1,
           sum(attrition * wins) / nullif((tp + fn) * (tn + fp), 0) AS auc
    FROM (
        SELECT *, sum(1 - attrition) OVER (PARTITION BY model, segment ORDER BY margin)
                  - sum(1 - attrition) OVER (PARTITION BY model, segment, margin) / 2 AS wins
        FROM margins JOIN members USING (row_id) JOIN prepared_data USING (row_id)
        WHERE attrition IN (0, 1) AND margin IS NOT NULL
    ) GROUP BY model, segment
"""
