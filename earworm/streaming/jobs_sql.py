"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from earworm.plans.shared_sql import WITH_SHARED, WITH_SUBMITTED_SCORES

STREAM_CLEAN_LISTENS = f"""{WITH_SHARED}
SELECT DISTINCT user_id, recording_msid, played_at, track_string_id, played_at::DATE AS played_on
FROM attributed WHERE played_at IS NOT NULL
"""

STREAM_POPULARITY_TOP_N = f"{WITH_SHARED} SELECT * FROM chart"

STREAM_DAILY_CHARTS = f"""{WITH_SHARED}
SELECT played_on, (row_number() OVER (PARTITION BY played_on ORDER BY count(*) DESC, track_string_id))::INT AS rank,
    track_string_id, count(*) AS listens
FROM (SELECT played_at::DATE AS played_on, track_string_id FROM train)
WHERE played_on IS NOT NULL AND track_string_id IS NOT NULL
GROUP BY played_on, track_string_id QUALIFY rank <= 10
"""

STREAM_INTERACTION_MATRIX = f"""{WITH_SHARED}
SELECT user_id, track_string_id, count(*) AS listens, max(played_at) AS last_listen FROM attributed GROUP BY ALL
"""

STREAM_USER_WARMUP = """
SELECT user_id, count(*) AS listens, count(*) < 5 AS is_cold,
    list(played_at ORDER BY played_at NULLS LAST)[5] AS warm_at
FROM interactions WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_LIST_EVALUATION = f"""{WITH_SUBMITTED_SCORES}
SELECT trial AS model_name, user_id, n_tracks, hits, ndcg FROM scores WHERE k = 100
"""

STREAM_CATALOGUE_UPSERT = f"""{WITH_SHARED}
SELECT recording_msid, update_id, recording_mbid, track_string_id, artist_name, track_name, updated_at
FROM latest_updates
"""
