"""Brute-force DuckDB reference queries for the exact nearest-neighbour searches."""

from earworm.plans.shared_sql import WITH_SHARED

FACTOR_TOP_N = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
products AS (
    SELECT u.vec_id AS user_vec_id, t.vec_id AS track_vec_id, list_dot_product(u.vector, t.vector) AS score
    FROM usable u, usable t
)
SELECT user_vec_id,
    (row_number() OVER (PARTITION BY user_vec_id ORDER BY round(score, 9) DESC, track_vec_id))::INT AS rank,
    track_vec_id, score
FROM products QUALIFY rank <= 100
"""

COLISTEN_SIMILAR_TRACKS = f"""{WITH_SHARED},
audiences AS (SELECT *, count(*) OVER (PARTITION BY track_string_id) AS listeners FROM matrix),
neighbours AS (
    SELECT a.track_string_id, b.track_string_id AS similar_track, count(*) AS shared,
        count(*) / sqrt(any_value(a.listeners * b.listeners)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.track_string_id <> b.track_string_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT track_string_id,
    (row_number() OVER (PARTITION BY track_string_id ORDER BY round(similarity, 9) DESC, similar_track))::INT AS rank,
    similar_track, shared, similarity
FROM neighbours QUALIFY rank <= 10
"""
