"""DuckDB reference queries for the evaluation jobs."""

from earworm.plans.popularity_sql import (
    POPULARITY_DAMPED,
    POPULARITY_TIME_WEIGHTED,
    USER_TOP_TRACKS,
)
from earworm.plans.shared_sql import (
    SCORE_CTES,
    WITH_POPULAR_SCORES,
    WITH_SHARED,
    WITH_SUBMITTED_SCORES,
)

GROUND_TRUTH_LISTS = f"""{WITH_SHARED}
SELECT user_id, coalesce(list(track_id ORDER BY track_id) FILTER (track_id IS NOT NULL), []) AS ground_truth,
    count(DISTINCT track_id) AS n_tracks
FROM test LEFT JOIN dictionary USING (track_string_id) WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_NDCG = f"""{WITH_POPULAR_SCORES}
SELECT user_id, truth_listens, hits, coalesce(gain / best_gain, 0) AS ndcg
FROM scores LEFT JOIN perfect ON length = least(k, truth_listens) WHERE k = 100
"""

USER_AVERAGE_PRECISION = f"""{WITH_SUBMITTED_SCORES}
SELECT trial AS model_name, user_id, truth_listens, hits, coalesce(precisions / truth_listens, 0) AS ap
FROM scores WHERE k = 100
"""

EVALUATE_SUBMITTED_LISTS = f"""{WITH_SUBMITTED_SCORES}
SELECT trial AS model_name, k, users, users_with_list, mean_ndcg, mean_ap FROM means
"""

EVALUATE_COLD_START = f"""{WITH_SHARED},
cases AS (
    SELECT struct_pack(model_name, fallback) AS trial, *
    FROM models, (VALUES (false), (true)) f(fallback), test_users WHERE train_listens = 0
),
truth AS (SELECT * FROM cases JOIN test USING (user_id)),
lists AS (
    SELECT trial, user_id, rank, track_string_id FROM cases JOIN accepted_entries USING (model_name, user_id)
    UNION ALL
    SELECT trial, user_id, rank, track_string_id
    FROM (SELECT * FROM cases ANTI JOIN accepted_entries USING (model_name, user_id) WHERE fallback), chart
),
{SCORE_CTES}
SELECT trial.model_name, trial.fallback, users, mean_ndcg, mean_ap FROM means WHERE k = 100
"""

EVALUATE_BY_HISTORY_SIZE = f"""{WITH_SUBMITTED_SCORES}
SELECT trial AS model_name,
    CASE WHEN train_listens >= 100 THEN 'heavy' WHEN train_listens >= 5 THEN 'regular'
         WHEN train_listens >= 1 THEN 'sparse' ELSE 'none' END AS band,
    count(*) AS users, avg(ndcg) AS mean_ndcg, avg(ap) AS mean_ap
FROM scores JOIN test_users USING (user_id) WHERE k = 100 GROUP BY ALL
"""

EVALUATE_REPLAY_BASELINE = f"""{WITH_SHARED},
truth AS (SELECT 'replay' AS trial, * FROM test),
lists AS (SELECT 'replay' AS trial, * FROM ({USER_TOP_TRACKS})),
{SCORE_CTES}
SELECT k, users, users_with_list, mean_ndcg, mean_ap FROM means
"""

COMPARE_POPULARITY_VARIANTS = f"""{WITH_SHARED},
charts AS (
    SELECT 'plain' AS trial, rank, track_string_id FROM chart
    UNION ALL SELECT 'damped', rank, track_string_id FROM ({POPULARITY_DAMPED})
    UNION ALL SELECT 'time_weighted', rank, track_string_id FROM ({POPULARITY_TIME_WEIGHTED})
),
truth AS (SELECT unnest(['plain', 'damped', 'time_weighted']) AS trial, * FROM test),
lists AS (SELECT * FROM test_users, charts),
{SCORE_CTES}
SELECT trial AS variant, k, users, mean_ndcg, mean_ap FROM means
"""

COMPARE_MODELS_PAIRED = f"""{WITH_SUBMITTED_SCORES}
SELECT model_a, model_b, count(*) AS users,
    count(*) FILTER (difference > 1e-9) AS wins, count(*) FILTER (difference < -1e-9) AS losses,
    avg(difference) AS mean_diff, stddev_samp(difference) / sqrt(count(*)) AS std_error
FROM (
    SELECT a.trial AS model_a, b.trial AS model_b, a.ndcg - b.ndcg AS difference
    FROM scores a JOIN scores b USING (user_id, k) WHERE k = 100 AND a.trial < b.trial
)
GROUP BY ALL
"""

LIST_COVERAGE_REPORT = f"""{WITH_SHARED}
SELECT m.model_name, k, count(e.track_string_id) AS entries, count(DISTINCT track_id) AS n_tracks,
    count(DISTINCT track_id) / nullif((SELECT count(*) FROM dictionary), 0) AS coverage,
    count(chart.rank) / nullif(count(e.track_string_id), 0) AS popular_share
FROM (SELECT model_name, unnest([5, 10, 20, 50, 100]) AS k FROM models) m
LEFT JOIN accepted_entries e ON e.model_name = m.model_name AND e.rank <= k
LEFT JOIN dictionary USING (track_string_id) LEFT JOIN chart USING (track_string_id)
GROUP BY m.model_name, k
"""
