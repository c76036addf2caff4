"""DuckDB reference queries for the hybrid jobs, which blend submitted lists with the popularity baseline."""

from earworm.plans.shared_sql import SCORE_CTES, WITH_SHARED

_WITH_CANDIDATES = f"""{WITH_SHARED},
popular AS (
    SELECT track_string_id,
        coalesce((listens - min(listens) OVER ()) / nullif(max(listens) OVER () - min(listens) OVER (), 0), 1) AS part
    FROM chart
),
personal AS (
    SELECT model_name, user_id, track_string_id,
        coalesce((rating - min(rating) OVER own) / nullif(max(rating) OVER own - min(rating) OVER own, 0), 1) AS part
    FROM accepted_entries WHERE track_string_id IS NOT NULL AND isfinite(rating)
    WINDOW own AS (PARTITION BY model_name, user_id)
),
candidates AS (
    SELECT model_name, user_id, track_string_id,
        coalesce(everyone.part, 0) AS popular_part, coalesce(personal.part, 0) AS personal_part
    FROM (SELECT * FROM models, test_users, popular) everyone
    FULL JOIN personal USING (model_name, user_id, track_string_id)
    WHERE user_id IN (SELECT user_id FROM test_users)
)"""

HYBRID_RANK = f"""{_WITH_CANDIDATES}
SELECT model_name, user_id,
    (row_number() OVER (PARTITION BY model_name, user_id ORDER BY round(score, 9) DESC, track_string_id))::INT AS rank,
    track_string_id, score
FROM (SELECT *, 0.3 * popular_part + 0.7 * personal_part AS score FROM candidates)
QUALIFY rank <= 20
"""

HYBRID_WEIGHT_SWEEP = f"""{_WITH_CANDIDATES},
weights AS (SELECT unnest([0, 0.3, 0.5, 0.7, 1])::DOUBLE AS weight),
truth AS (SELECT struct_pack(model_name, weight) AS trial, * FROM test, models, weights),
lists AS (
    SELECT struct_pack(model_name, weight) AS trial, user_id, track_string_id,
        row_number() OVER (
            PARTITION BY model_name, weight, user_id
            ORDER BY round(weight * popular_part + (1 - weight) * personal_part, 9) DESC, track_string_id
        ) AS rank
    FROM candidates, weights
),
{SCORE_CTES}
SELECT trial.model_name, trial.weight, users, mean_ndcg FROM means WHERE k = 100
"""
