-- The attempt that counts per (run, kind, key): first success, else last failure.
WITH chosen AS (
  SELECT run_id, kind, key, capture_id, attempt, status, coalesce(any_ok, false) AS ok, n_attempts, fetched_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, kind, key ORDER BY
        CASE WHEN coalesce(any_ok, false) THEN (CASE WHEN status = 200 THEN 0 ELSE 1 END) ELSE 0 END,
        CASE WHEN coalesce(any_ok, false) THEN attempt ELSE -attempt END,
        CASE WHEN coalesce(any_ok, false) THEN epoch_us(fetched_at) ELSE -epoch_us(fetched_at) END,
        CASE WHEN coalesce(any_ok, false) THEN capture_id ELSE -capture_id END) AS rn
    FROM (
      SELECT *, bool_or(status = 200) OVER w AS any_ok, count(*) OVER w AS n_attempts
      FROM (SELECT DISTINCT capture_id, run_id, kind, key, attempt, status, fetched_at
            FROM captures WHERE attempt <= 3)
      WINDOW w AS (PARTITION BY run_id, kind, key)))
  WHERE rn = 1)
SELECT run_id, kind, key, capture_id, attempt, status, ok, n_attempts FROM chosen
