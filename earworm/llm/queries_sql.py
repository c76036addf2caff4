"""DuckDB reference SQL used by the tests to validate query results."""

SUBSTRING_DEDUP = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT row_id, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[place:place + 34], ' ') FOR place IN range(1, len(words) - 33)]) AS passage
    FROM split),
removed AS (
    SELECT DISTINCT row_id, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)),
remaining AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN remaining USING (row_id)
"""
