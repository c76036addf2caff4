"""DuckDB SQL fragments shared by the reference queries."""

# Query prefix that defines the shared CTEs. DuckDB evaluates only those that are referenced.
WITH_SHARED = """
WITH RECURSIVE
keyed AS (SELECT *, coalesce(recording_mbid, recording_msid) AS track_string_id FROM tracks),
dictionary AS (
    SELECT track_string_id, row_number() OVER (ORDER BY track_string_id) - 1 AS track_id
    FROM (SELECT DISTINCT track_string_id FROM keyed WHERE track_string_id IS NOT NULL)
),
catalogue AS (
    SELECT recording_msid, min(track_string_id) AS track_string_id
    FROM keyed WHERE recording_msid IS NOT NULL GROUP BY ALL
),
latest_updates AS (
    SELECT *, coalesce(recording_mbid, recording_msid) AS track_string_id
    FROM track_updates WHERE recording_msid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recording_msid ORDER BY updated_at DESC, update_id DESC) = 1
),
updated_catalogue AS (
    SELECT recording_msid, coalesce(u.track_string_id, c.track_string_id) AS track_string_id
    FROM catalogue c FULL JOIN latest_updates u USING (recording_msid)
),
train AS (
    SELECT *, coalesce(pow(2, (played_at::DATE - max(played_at::DATE) OVER ()) / 90), 0) AS recency
    FROM interactions LEFT JOIN catalogue USING (recording_msid)
),
test AS (SELECT * FROM interactions_test LEFT JOIN catalogue USING (recording_msid)),
attributed AS (SELECT * FROM train WHERE user_id IS NOT NULL AND track_string_id IS NOT NULL),
matrix AS (SELECT user_id, track_string_id, count(*) AS listens FROM attributed GROUP BY ALL),
played AS (
    SELECT track_string_id, count(*) AS listens, count(DISTINCT user_id) AS listeners, sum(recency) AS decayed
    FROM train WHERE track_string_id IS NOT NULL GROUP BY ALL
),
chart AS (
    SELECT (row_number() OVER (ORDER BY listens DESC, track_string_id))::INT AS rank, track_string_id, listens
    FROM played QUALIFY rank <= 100
),
test_users AS (
    SELECT user_id, (SELECT count(*) FROM interactions i WHERE i.user_id = t.user_id) AS train_listens
    FROM (SELECT DISTINCT user_id FROM interactions_test WHERE user_id IS NOT NULL) t
),
models AS (SELECT DISTINCT model_name FROM submitted_lists),
submitted_entries AS (
    SELECT model_name, user_id, rank, entry.track_string_id, entry.rating::DOUBLE AS rating
    FROM (
        SELECT model_name, user_id, generate_subscripts(recommendations, 1) AS rank, unnest(recommendations) AS entry
        FROM (SELECT DISTINCT ON (model_name, user_id) * FROM submitted_lists)
    )
),
accepted_entries AS (
    SELECT * FROM submitted_entries ANTI JOIN (
        SELECT model_name, user_id FROM submitted_entries
        GROUP BY ALL HAVING count(track_string_id) > count(DISTINCT track_string_id)
    ) USING (model_name, user_id)
)"""

# Inputs: `truth(trial, user_id, track_string_id)`, one row per listen; `lists(trial, user_id, rank, track_string_id)`.
# Outputs: `scores`, one row per trial, user and cut-off; `means`, one row per trial and cut-off.
SCORE_CTES = """
truth_sizes AS (
    SELECT trial, user_id, count(DISTINCT track_string_id) AS n_tracks, count(track_string_id) AS truth_listens
    FROM truth WHERE user_id IS NOT NULL GROUP BY ALL
),
hit_ranks AS (
    SELECT trial, user_id, rank, row_number() OVER (PARTITION BY trial, user_id ORDER BY rank) AS hits_so_far
    FROM lists SEMI JOIN truth USING (trial, user_id, track_string_id)
),
perfect AS (SELECT length, sum(1 / log2(length + 1)) OVER (ORDER BY length) AS best_gain FROM range(1, 101) r(length)),
gains AS (
    SELECT trial, user_id, k, n_tracks, truth_listens,
        count(*) FILTER (rank <= k) AS hits,
        sum(1 / log2(rank + 1)) FILTER (rank <= k) AS gain,
        sum(hits_so_far / rank) FILTER (rank <= k) AS precisions
    FROM (SELECT *, unnest([5, 10, 20, 50, 100]) AS k FROM truth_sizes) LEFT JOIN hit_ranks USING (trial, user_id)
    GROUP BY ALL
),
scores AS (
    SELECT gains.*,
        EXISTS (FROM lists l WHERE l.trial = gains.trial AND l.user_id = gains.user_id) AS has_list,
        coalesce(gain / best_gain, 0) AS ndcg,
        coalesce(precisions / least(k, n_tracks), 0) AS ap
    FROM gains LEFT JOIN perfect ON length = least(k, n_tracks)
),
means AS (
    SELECT trial, k, count(*) AS users, count(*) FILTER (has_list) AS users_with_list,
        avg(ndcg) AS mean_ndcg, avg(ap) AS mean_ap
    FROM scores GROUP BY ALL
)"""

WITH_POPULAR_SCORES = f"""{WITH_SHARED},
truth AS (SELECT 'popularity' AS trial, * FROM test),
lists AS (SELECT 'popularity' AS trial, * FROM test_users, chart),
{SCORE_CTES}"""

WITH_SUBMITTED_SCORES = f"""{WITH_SHARED},
truth AS (SELECT model_name AS trial, * FROM test, models),
lists AS (SELECT model_name AS trial, * FROM accepted_entries),
{SCORE_CTES}"""

# Deterministic hash in [0, 2**32) that assigns a listen to a train/test split or a fold.
SPLIT_HASH = """
('0x' || left(md5(concat_ws('-', 42, coalesce(user_id::TEXT, chr(0)), coalesce(recording_msid, chr(0)))), 8))::BIGINT"""
