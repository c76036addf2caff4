"""DuckDB reference query for the staged run of the popularity model."""

from earworm.plans.shared_sql import WITH_POPULAR_SCORES

STAGED_RUN_RESUME = f"""{WITH_POPULAR_SCORES},
cohorts AS (
    SELECT 'all' AS cohort, k, avg(ndcg) AS ndcg, avg(ap) AS ap FROM scores GROUP BY k
    UNION ALL
    SELECT 'cold_start', k, avg(ndcg), avg(ap)
    FROM scores JOIN test_users USING (user_id) WHERE train_listens = 0 AND k = 100 GROUP BY k
)
SELECT 'popularity' AS model_name, cohort, k, unnest(['ndcg', 'map']) AS metric, unnest([ndcg, ap]) AS metric_value
FROM cohorts
"""
