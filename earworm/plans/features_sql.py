"""DuckDB reference queries for the exact feature jobs."""

from earworm.plans.shared_sql import WITH_SHARED

USER_FEATURES = f"""{WITH_SHARED}
SELECT user_id, count(*) AS listens, count(DISTINCT track_string_id) AS n_tracks,
    min(played_at) AS first_listen, max(played_at) AS last_listen
FROM attributed GROUP BY ALL
"""

TRACK_FEATURES = f"""{WITH_SHARED}
SELECT track_string_id, count(*) AS recordings, coalesce(listens, 0) AS listens, coalesce(listeners, 0) AS listeners
FROM catalogue LEFT JOIN played USING (track_string_id) GROUP BY ALL
"""

USER_TRACK_FEATURES = f"""{WITH_SHARED}
SELECT user_id, track_string_id, count(*) AS listens, sum(recency) AS decayed,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS user_share, max(played_at) AS last_listen
FROM attributed GROUP BY user_id, track_string_id
"""

LISTEN_HISTORY_FEATURES = f"""{WITH_SHARED}
SELECT user_id, track_string_id, played_at,
    rank() OVER (PARTITION BY user_id ORDER BY played_at) - 1 AS user_before,
    rank() OVER (PARTITION BY track_string_id ORDER BY played_at) - 1 AS track_before,
    rank() OVER (PARTITION BY user_id, track_string_id ORDER BY played_at) - 1 AS pair_before
FROM attributed WHERE played_at IS NOT NULL
"""
