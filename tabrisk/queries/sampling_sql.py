"""The deterministic sampling queries in DuckDB SQL.

The nearest-neighbour queries compare all pairs of rows, so they only suit small tables.
"""

from tabrisk.queries.features_sql import FEATURE_COLUMNS

ASSEMBLE_FEATURES = f"""
    SELECT * FROM (
        SELECT row_id, list_value(*COLUMNS({FEATURE_COLUMNS})) AS features, attrition::INT AS label
        FROM prepared_data WHERE attrition IN (0, 1)
    )
    WHERE len([x FOR x IN features IF isfinite(x)]) = len(features)
"""

CLASS_WEIGHTS = f"""
    SELECT row_id, label AS attrition,
           count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight,
           (1 + 2 * label)::DOUBLE AS positive_weight
    FROM ({ASSEMBLE_FEATURES})
"""

_RANKED_PAIRS = """
    SELECT own.row_id, own.label, other.row_id AS neighbour_id, other.label AS neighbour_label,
           list_distance(own.features, other.features) AS distance,
           row_number() OVER (PARTITION BY own.row_id ORDER BY distance, other.row_id)::INT AS place
    FROM searched AS own JOIN searched AS other ON own.row_id <> other.row_id
"""

MINORITY_NEIGHBOURS = f"""
    WITH usable AS ({ASSEMBLE_FEATURES}),
    searched AS (SELECT * FROM usable WHERE label = (SELECT avg(label) <= 0.5 FROM usable)::INT)
    SELECT row_id, place, neighbour_id, distance FROM ({_RANKED_PAIRS}) WHERE place <= 5
"""

EDITED_NEIGHBOURS = f"""
    WITH searched AS ({ASSEMBLE_FEATURES})
    SELECT row_id, label AS attrition, count(*) FILTER (label = neighbour_label)::INT AS agreeing,
           agreeing = 3 AS kept
    FROM ({_RANKED_PAIRS}) WHERE place <= 3 GROUP BY row_id, label
"""
