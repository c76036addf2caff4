"""DuckDB reference queries for the matrix jobs."""

from earworm.plans.shared_sql import WITH_SHARED

_WITH_INDEXES = f"""{WITH_SHARED},
user_index AS (
    SELECT user_id, count(*) AS n_tracks, row_number() OVER (ORDER BY count(*) DESC, user_id::TEXT) - 1 AS user_idx
    FROM matrix GROUP BY user_id
),
track_index AS (
    SELECT track_string_id, count(*) AS listeners,
        row_number() OVER (ORDER BY count(*) DESC, track_string_id) - 1 AS track_idx
    FROM matrix GROUP BY track_string_id
)"""

INTERACTION_MATRIX = f"{WITH_SHARED} SELECT * FROM matrix"

USER_FREQUENCY_INDEX = f"{_WITH_INDEXES} SELECT * FROM user_index"

TRACK_FREQUENCY_INDEX = f"{_WITH_INDEXES} SELECT * FROM track_index"

INDEXED_MATRIX_ROUND_TRIP = f"""{_WITH_INDEXES}
SELECT user_idx, track_idx, listens, user_id, track_string_id
FROM matrix JOIN user_index USING (user_id) JOIN track_index USING (track_string_id)
"""

INTERACTION_MATRIX_MERGE = f"""{WITH_SHARED}
SELECT user_id, track_string_id, count(*) AS listens, count(is_new) AS added
FROM (SELECT * FROM train UNION ALL BY NAME SELECT *, true AS is_new FROM test)
WHERE user_id IS NOT NULL AND track_string_id IS NOT NULL GROUP BY ALL
"""

INTERACTION_MATRIX_REKEY = f"""{WITH_SHARED},
recounted AS (
    SELECT user_id, track_string_id, count(*) AS listens
    FROM interactions JOIN updated_catalogue USING (recording_msid) WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, track_string_id, coalesce(m.listens, 0) AS listens_before, coalesce(r.listens, 0) AS listens_after
FROM matrix m FULL JOIN recounted r USING (user_id, track_string_id)
WHERE m.listens IS DISTINCT FROM r.listens
"""

MIN_INTERACTIONS_CORE = f"""{WITH_SHARED},
passes(user_id, track_string_id, listens, is_final) AS (
    SELECT *, false FROM matrix
    UNION ALL
    SELECT user_id, track_string_id, listens, bool_and(stays) OVER () AS all_stay
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY track_string_id)) >= 5 stays
        FROM passes WHERE NOT is_final
    )
    QUALIFY stays
)
SELECT user_id, track_string_id, listens FROM passes WHERE is_final
"""
