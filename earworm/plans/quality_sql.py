"""DuckDB reference queries for the data quality jobs."""

from earworm.plans.shared_sql import WITH_SHARED

VALIDATION_REPORT = f"""{WITH_SHARED}
SELECT 'interactions' AS table_name, 'null_user' AS rule_name,
    count(*) - count(user_id) AS failing_rows, count(*) AS total_rows FROM train
UNION ALL SELECT 'interactions', 'null_msid', count(*) - count(recording_msid), count(*) FROM train
UNION ALL SELECT 'interactions', 'unmatched_msid', count(recording_msid) - count(track_string_id), count(*) FROM train
UNION ALL SELECT 'interactions_test', 'null_user', count(*) - count(user_id), count(*) FROM test
UNION ALL SELECT 'interactions_test', 'null_msid', count(*) - count(recording_msid), count(*) FROM test
UNION ALL SELECT 'interactions_test', 'unmatched_msid', count(recording_msid) - count(track_string_id), count(*)
    FROM test
UNION ALL SELECT 'tracks', 'duplicate_msid', count(recording_msid) - count(DISTINCT recording_msid), count(*) FROM keyed
UNION ALL SELECT 'tracks', 'null_key', count(*) - count(track_string_id), count(*) FROM keyed
"""

CLEAN_INTERACTIONS = (
    f"{WITH_SHARED} SELECT user_id, recording_msid, played_at FROM attributed"
)

UNMATCHED_RECORDINGS = """
SELECT recording_msid, count(*) FILTER (NOT is_test) AS train_listens, count(*) FILTER (is_test) AS test_listens,
    count(DISTINCT user_id) AS listeners
FROM (SELECT *, false AS is_test FROM interactions UNION ALL SELECT *, true FROM interactions_test)
ANTI JOIN tracks USING (recording_msid)
WHERE recording_msid IS NOT NULL GROUP BY ALL
"""

VALIDATE_SUBMITTED_LISTS = f"""{WITH_SHARED}
SELECT model_name, user_id, count(rank) AS entries,
    count(rank) - count(track_string_id) AS null_tracks,
    count(track_string_id) - count(DISTINCT track_string_id) AS repeats,
    count(track_string_id) - count(track_id) AS unknown_tracks,
    count(rank) - count(*) FILTER (isfinite(rating)) AS bad_ratings,
    count(track_string_id) > count(DISTINCT track_string_id) AS refused
FROM (SELECT DISTINCT model_name, user_id FROM submitted_lists)
LEFT JOIN submitted_entries USING (model_name, user_id) LEFT JOIN dictionary USING (track_string_id)
GROUP BY ALL
"""

TRAIN_TEST_OVERLAP = f"""{WITH_SHARED},
units AS (
    SELECT is_test, unnest(['listen', 'user', 'track', 'user_track']) AS unit,
        unnest([
            user_id || '/' || played_at || '/' || recording_msid, user_id::TEXT,
            track_string_id, user_id || '/' || track_string_id
        ]) AS value
    FROM (SELECT *, false AS is_test FROM train UNION ALL BY NAME SELECT *, true AS is_test FROM test)
),
tested AS (
    SELECT unit, value, bool_or(NOT is_test) AS trained FROM units
    WHERE value IS NOT NULL GROUP BY ALL HAVING bool_or(is_test)
)
SELECT unit, count(value) AS in_test, count(*) FILTER (trained) AS also_in_train
FROM (SELECT unnest(['listen', 'user', 'track', 'user_track']) AS unit) LEFT JOIN tested USING (unit) GROUP BY ALL
"""
