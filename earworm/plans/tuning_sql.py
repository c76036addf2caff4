"""DuckDB reference queries for validating and tuning the popularity model."""

from earworm.plans.shared_sql import SPLIT_HASH, SCORE_CTES, WITH_SHARED

# Recommend each trial's top 100 `candidates(trial, track_string_id, score)` to all its users and score the lists.
_CHART_SCORE_CTES = f"""
lists AS (
    SELECT * FROM (SELECT DISTINCT trial, user_id FROM truth) JOIN (
        SELECT *, row_number() OVER (PARTITION BY trial ORDER BY score DESC, track_string_id) AS rank
        FROM candidates WHERE track_string_id IS NOT NULL QUALIFY rank <= 100
    ) USING (trial)
),
{SCORE_CTES}"""

POPULARITY_CROSS_VALIDATION = f"""{WITH_SHARED},
truth AS (
    SELECT floor(5 * {SPLIT_HASH} / 2 ** 32)::INT AS trial, * FROM train
    WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
),
candidates AS (
    SELECT fold AS trial, track_string_id, count(*) AS score
    FROM range(5) folds(fold) JOIN truth ON truth.trial <> fold GROUP BY fold, track_string_id
),
{_CHART_SCORE_CTES}
SELECT trial AS fold, k, users, mean_ndcg, mean_ap FROM means
"""

POPULARITY_MONTHLY_BACKTEST = f"""{WITH_SHARED},
truth AS (SELECT date_trunc('month', played_at)::DATE AS trial, * FROM train WHERE played_at IS NOT NULL),
candidates AS (
    SELECT trial, track_string_id, count(*) AS score
    FROM (SELECT DISTINCT trial FROM truth) JOIN train ON played_at < trial GROUP BY ALL
),
{_CHART_SCORE_CTES}
SELECT trial AS month_start, users, mean_ndcg, mean_ap FROM means WHERE k = 100
"""

POPULARITY_DAMPING_SEARCH = f"""{WITH_SHARED},
split AS (
    SELECT unnest([0.5, 5, 50, 500, 5000])::DOUBLE AS trial, *,
        user_id IS NOT NULL AND recording_msid IS NOT NULL AND {SPLIT_HASH} < floor(0.2 * 2 ** 32) AS validates
    FROM train
),
truth AS (SELECT * FROM split WHERE validates),
candidates AS (
    SELECT trial, track_string_id, count(*) / (count(DISTINCT user_id) + trial) AS score
    FROM split WHERE NOT validates GROUP BY trial, track_string_id
),
{_CHART_SCORE_CTES}
SELECT trial AS damping, users, mean_ndcg, row_number() OVER (ORDER BY round(mean_ndcg, 9) DESC, trial) = 1 AS is_best
FROM means WHERE k = 100
"""
