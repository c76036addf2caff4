"""DuckDB reference queries for the split and cohort jobs."""

from earworm.plans.shared_sql import SPLIT_HASH, WITH_SHARED

SPLIT_HOLDOUT = f"SELECT *, if({SPLIT_HASH} < floor(0.2 * 2 ** 32), 'test', 'train') AS side FROM interactions"

SPLIT_KFOLD = (
    f"SELECT *, floor(5 * {SPLIT_HASH} / 2 ** 32)::INT AS fold FROM interactions"
)

SPLIT_BY_TIME = """
SELECT *,
    if(user_id IS NOT NULL AND row_number() OVER latest_first <= count(*) OVER history // 5, 'test', 'train') AS side
FROM interactions
WINDOW history AS (PARTITION BY user_id),
    latest_first AS (PARTITION BY user_id ORDER BY played_at DESC NULLS LAST, recording_msid DESC NULLS LAST)
"""

DISTINCT_USERS = "SELECT DISTINCT user_id FROM interactions WHERE user_id IS NOT NULL"

COLD_START_USERS = (
    f"{WITH_SHARED} SELECT user_id FROM test_users WHERE train_listens = 0"
)

COLD_START_INTERACTIONS = """
SELECT * FROM interactions_test ANTI JOIN interactions USING (user_id) WHERE user_id IS NOT NULL
"""

COLD_START_MIN_HISTORY = (
    f"{WITH_SHARED} SELECT * FROM test_users WHERE train_listens < 5"
)

COHORT_SIZES = """
WITH activity AS (
    SELECT user_id, count(*) FILTER (NOT is_test) AS trained, count(*) FILTER (is_test) AS tested
    FROM (SELECT user_id, false AS is_test FROM interactions UNION ALL SELECT user_id, true FROM interactions_test)
    WHERE user_id IS NOT NULL GROUP BY ALL
),
members AS (
    SELECT 'train' AS cohort, * FROM activity WHERE trained > 0
    UNION ALL SELECT 'test', * FROM activity WHERE tested > 0
    UNION ALL SELECT 'returning', * FROM activity WHERE trained > 0 AND tested > 0
    UNION ALL SELECT 'cold_start', * FROM activity WHERE trained = 0
    UNION ALL SELECT 'lapsed', * FROM activity WHERE tested = 0
)
SELECT cohort, count(user_id) AS users,
    coalesce(sum(trained), 0)::BIGINT AS train_listens, coalesce(sum(tested), 0)::BIGINT AS test_listens
FROM (SELECT unnest(['train', 'test', 'returning', 'cold_start', 'lapsed']) AS cohort) LEFT JOIN members USING (cohort)
GROUP BY ALL
"""
