-- Attempts per run and kind: successes, HTTP errors and transport errors.
WITH c AS (SELECT DISTINCT capture_id, run_id, kind, status FROM captures)
SELECT run_id, kind, count(*) AS n_attempts,
  count(*) FILTER (WHERE status = 200) AS n_ok,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS n_http_error,
  count(*) FILTER (WHERE status IS NULL) AS n_transport_error
FROM c GROUP BY run_id, kind
