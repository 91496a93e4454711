"""The model's design matrix, stated in DuckDB SQL over views named like the tables. Tests compare the two."""

from gatetake.warehouse.sql import DIM_MATCHS_SQL

ENCODE_FEATURES_SQL = f"""
WITH matches AS (SELECT * FROM ({DIM_MATCHS_SQL}) WHERE match_date IS NOT NULL),
levelled AS (
    SELECT session_id, unnest(['competition', 'venue']) AS factor, unnest([competition_name, venue_name]) AS level
    FROM matches
),
indicators AS (
    SELECT factor, level FROM levelled GROUP BY factor, level
    QUALIFY row_number() OVER (PARTITION BY factor ORDER BY level NULLS LAST) > 1
)
SELECT session_id, factor || coalesce('=' || i.level, '_null') AS feature,
       (m.level IS NOT DISTINCT FROM i.level)::DOUBLE AS value
FROM levelled m JOIN indicators i USING (factor)
UNION ALL SELECT session_id, 'month', month(match_date) FROM matches
UNION ALL SELECT session_id, 'is_weekend', (isodow(match_date) > 5)::DOUBLE FROM matches
"""
