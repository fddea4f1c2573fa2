-- Component fetches per run that repeated a key already fetched in the run.
WITH c AS (SELECT DISTINCT capture_id, run_id, key FROM captures WHERE kind = 'component'),
k AS (SELECT run_id, key, count(*) AS n FROM c GROUP BY run_id, key),
t AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, key) AS rn FROM k)
SELECT run_id, CAST(sum(n) AS BIGINT) AS n_fetches, CAST(count(*) AS BIGINT) AS n_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeated,
       max(CASE WHEN rn = 1 THEN key END) AS top_key, CAST(max(CASE WHEN rn = 1 THEN n END) AS BIGINT) AS top_count
FROM t GROUP BY run_id
