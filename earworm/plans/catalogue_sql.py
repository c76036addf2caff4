"""DuckDB reference queries for the catalogue jobs."""

from earworm.plans.shared_sql import WITH_SHARED

TRACK_KEY = f"{WITH_SHARED} SELECT * FROM keyed"

PREPROCESS_TRACK_MAPPING = f"""{WITH_SHARED}
SELECT track_string_id, recording_msid, track_id FROM keyed LEFT JOIN dictionary USING (track_string_id)
"""

TRACK_ID_DENSE = f"{WITH_SHARED} SELECT * FROM dictionary"

APPLY_TRACK_MAPPING = f"""{WITH_SHARED}
SELECT user_id, recording_msid, played_at, track_string_id, track_id
FROM train LEFT JOIN dictionary USING (track_string_id)
"""

CLEAN_TRACKS = f"""{WITH_SHARED}
SELECT recording_msid, track_string_id, artist_name, track_name,
    count(*) OVER recording AS source_rows, count(DISTINCT track_string_id) OVER recording AS n_keys
FROM keyed WHERE recording_msid IS NOT NULL
WINDOW recording AS (PARTITION BY recording_msid)
QUALIFY row_number() OVER (recording ORDER BY track_string_id, artist_name NULLS FIRST, track_name NULLS FIRST) = 1
"""

TRACK_MAPPING_UPSERT = f"""{WITH_SHARED},
ids AS (
    SELECT * FROM dictionary
    UNION ALL
    SELECT track_string_id, (SELECT count(*) FROM dictionary) + row_number() OVER (ORDER BY track_string_id) - 1
    FROM (SELECT track_string_id FROM updated_catalogue EXCEPT SELECT track_string_id FROM dictionary)
)
SELECT recording_msid, u.track_string_id, track_id,
    CASE WHEN c.track_string_id IS NULL THEN 'inserted'
         WHEN c.track_string_id <> u.track_string_id THEN 'rekeyed'
         ELSE 'unchanged' END AS outcome
FROM updated_catalogue u JOIN ids USING (track_string_id) LEFT JOIN catalogue c USING (recording_msid)
"""

TRACK_IDENTITY_CLUSTERS = """
WITH RECURSIVE
claims AS (
    SELECT recording_msid, nullif(recording_mbid, '') AS mbid FROM tracks WHERE recording_msid IS NOT NULL
    UNION
    SELECT recording_msid, nullif(recording_mbid, '') FROM track_updates WHERE recording_msid IS NOT NULL
),
reachable(recording_msid, other) AS (
    SELECT recording_msid, recording_msid FROM claims
    UNION
    SELECT r.recording_msid, b.recording_msid
    FROM reachable r JOIN claims a ON a.recording_msid = r.other JOIN claims b USING (mbid)
)
SELECT recording_msid, min(other) AS cluster_msid, count(DISTINCT other) AS cluster_size FROM reachable GROUP BY ALL
"""
