"""DuckDB reference queries for the popularity jobs."""

from earworm.plans.shared_sql import WITH_POPULAR_SCORES, WITH_SHARED

TRACK_PLAY_COUNTS = (
    f"{WITH_SHARED} SELECT track_string_id, count(*) AS listens FROM train GROUP BY ALL"
)

POPULARITY_TOP_N = f"""{WITH_SHARED}
SELECT rank, track_string_id, track_id, listens FROM chart JOIN dictionary USING (track_string_id)
"""

POPULARITY_DAMPED = f"""{WITH_SHARED}
SELECT (row_number() OVER (ORDER BY score DESC, track_string_id))::INT AS rank, *
FROM (SELECT track_string_id, listens, listeners, listens / (listeners + 0.5::DOUBLE) AS score FROM played)
QUALIFY rank <= 100
"""

POPULARITY_TIME_WEIGHTED = f"""{WITH_SHARED}
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, track_string_id))::INT AS rank, *
FROM (
    SELECT track_string_id, listens, decayed,
        0.7 * (listens / max(listens) OVER ()) + 0.3 * coalesce(decayed / nullif(max(decayed) OVER (), 0), 0) AS score
    FROM played
)
QUALIFY rank <= 100
"""

POPULARITY_UNHEARD = f"""{WITH_SHARED}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY listens DESC, track_string_id))::INT AS rank,
    track_string_id, listens
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM interactions WHERE user_id IS NOT NULL), played)
ANTI JOIN matrix USING (user_id, track_string_id)
QUALIFY rank <= 100
"""

USER_TOP_TRACKS = f"""{WITH_SHARED}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY listens DESC, track_string_id))::INT AS rank,
    track_string_id, listens
FROM matrix QUALIFY rank <= 100
"""

POPULARITY_PREDICT_REQUESTS = f"""{WITH_SHARED}
SELECT DISTINCT request_id, user_id, rank, track_string_id
FROM list_requests JOIN chart ON rank <= coalesce(n_recommendations, 100)
"""

POPULARITY_TRAIN_EVALUATE = (
    f"{WITH_POPULAR_SCORES} SELECT k, users, mean_ndcg, mean_ap FROM means"
)
