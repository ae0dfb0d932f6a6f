"""The attendance queries in DuckDB SQL."""

import re

from tabrisk.functions.times import TIME_FORMATS
from tabrisk.queries.common_sql import SUMMARY_STATS_OF_X, unpivot_sql, missing


def _sheet_cells_sql(sheet: str) -> str:
    return rf"""(
        SELECT kept AS employee_id, strptime(name, 'd%Y_%m_%d')::DATE AS work_date, x AS cell,
               CASE WHEN regexp_full_match(x, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND x >= '0001'
                    THEN try_strptime(x, '%Y-%m-%d %H:%M:%S') END AS stamp
        FROM {unpivot_sql(sheet, "* EXCLUDE (employee_id)", "employee_id", "VARCHAR")}
    )"""


def _format_votes_sql(time_format: str) -> str:
    directives = {
        "yyyy": "%Y",
        "MM": "%m",
        "dd": "%d",
        "HH": "%H",
        "mm": "%M",
        "ss": "%S",
    }
    strptime_format = re.sub(
        "|".join(directives), lambda match: directives[match[0]], time_format
    )
    return f"""
        SELECT sheet, '{time_format}' AS time_format, count(stamp) AS cells,
               min(stamp) AS earliest, max(stamp) AS latest
        FROM (SELECT sheet, try_strptime(x, '{strptime_format}') AS parsed,
                     CASE WHEN year(parsed) > 0 AND strftime(parsed, '{strptime_format}') = x
                          THEN parsed END AS stamp
              FROM all_cells)
        GROUP BY sheet
    """


_ARRIVAL_HOUR = "hour(arrival) + minute(arrival) / 60"
_WORK_HOURS = "date_diff('microsecond', arrival, departure) / 3600e6"
_FEATURES = f"""
    avg({_ARRIVAL_HOUR}) AS avg_arrival_time, stddev_samp({_ARRIVAL_HOUR}) AS std_arrival_time,
    avg({_WORK_HOURS}) AS avg_work_hours
"""
_SHEET_DAYS = f"""
    SELECT employee_id, work_date, came.stamp AS arrival, went.stamp AS departure
    FROM {_sheet_cells_sql("in_time")} AS came
    JOIN {_sheet_cells_sql("out_time")} AS went USING (employee_id, work_date)
"""
_SWIPE_DAYS = """
    SELECT employee_id, work_date, min(swiped_at) FILTER (direction = 'in') AS arrival,
           max(swiped_at) FILTER (direction = 'out') AS departure
    FROM badge_swipes
    WHERE employee_id IS NOT NULL AND swiped_at IS NOT NULL AND direction IN ('in', 'out')
    GROUP BY ALL
"""

UNPIVOT_BADGE_SHEET = (
    f"SELECT employee_id, work_date, cell FROM {_sheet_cells_sql('in_time')}"
)

BADGE_CELL_AUDIT = f"""
    SELECT sheet, work_date, count(stamp) AS times, count(*) FILTER {missing("cell")} AS missing,
           count(*) FILTER (stamp IS NULL AND NOT {missing("cell")}) AS unreadable
    FROM (SELECT 'in_time' AS sheet, * FROM {_sheet_cells_sql("in_time")}
          UNION ALL SELECT 'out_time', * FROM {_sheet_cells_sql("out_time")})
    GROUP BY ALL
"""

INFER_TIME_FORMATS = f"""
    WITH all_cells AS (
        SELECT 'in_time' AS sheet, cell AS x FROM {_sheet_cells_sql("in_time")}
        UNION ALL SELECT 'out_time', cell FROM {_sheet_cells_sql("out_time")}
    )
    SELECT *, cells > max(cells) OVER (
        PARTITION BY sheet
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS chosen
    FROM ({" UNION ALL ".join(map(_format_votes_sql, TIME_FORMATS))})
"""

DAILY_ATTENDANCE = f"""
    SELECT *, {_ARRIVAL_HOUR} AS arrival_hour, {_WORK_HOURS} AS work_hours FROM ({_SHEET_DAYS})
"""

DAILY_SWIPE_ATTENDANCE = f"SELECT *, {_WORK_HOURS} AS work_hours FROM ({_SWIPE_DAYS})"

ATTENDANCE_FEATURES = (
    f"SELECT employee_id, {_FEATURES} FROM ({_SHEET_DAYS}) GROUP BY ALL"
)

ATTENDANCE_FEATURE_SUMMARY = f"""
    SELECT name AS feature, count(x) AS n, count(*) - count(x) AS missing, {SUMMARY_STATS_OF_X}
    FROM {unpivot_sql(f"({ATTENDANCE_FEATURES})", "* EXCLUDE (employee_id)")}
    GROUP BY name
"""

HOURS_BY_ATTRITION = f"""
    SELECT (attrition = 'Yes')::INT AS attrition, count(*) AS staff,
           count(avg_arrival_time) AS with_badges, avg(avg_arrival_time) AS avg_arrival_time,
           avg(std_arrival_time) AS std_arrival_time, avg(avg_work_hours) AS avg_work_hours
    FROM general_data LEFT JOIN ({ATTENDANCE_FEATURES}) USING (employee_id)
    WHERE attrition IN ('Yes', 'No')
    GROUP BY 1
"""

SWIPE_ATTENDANCE_FEATURES = f"""
    SELECT employee_id, count(arrival) AS arrival_days, {_FEATURES}
    FROM ({_SWIPE_DAYS})
    GROUP BY ALL
"""

REFRESH_ATTENDANCE_FEATURES = f"""
    SELECT employee_id, count(arrival) AS arrival_days, {_FEATURES}
    FROM ({_SHEET_DAYS} UNION ALL {_SWIPE_DAYS})
    GROUP BY ALL
"""
