-- Capture history per page kind and key.
WITH c AS (SELECT DISTINCT capture_id, run_id, kind, key, status, fetched_at FROM captures)
SELECT kind, key, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(DISTINCT run_id) AS n_runs, count(*) AS n_attempts, count(*) FILTER (WHERE status = 200) AS n_ok
FROM c GROUP BY kind, key
