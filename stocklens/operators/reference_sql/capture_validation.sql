-- Captures that break a capture rule, with the first reason.
WITH c AS (SELECT DISTINCT capture_id, run_id, kind, attempt, status, error, body IS NULL AS no_body, fetched_at, ingested_at FROM captures)
SELECT capture_id, run_id, reason FROM (
  SELECT capture_id, run_id,
    CASE WHEN kind IS NULL OR kind NOT IN ('detail', 'search', 'component') THEN 'bad_kind'
         WHEN attempt IS NULL OR attempt < 1 THEN 'bad_attempt'
         WHEN (status IS NULL) = (error IS NULL) THEN 'bad_status'
         WHEN status = 200 AND no_body THEN 'empty_body'
         WHEN ingested_at < fetched_at THEN 'bad_time' END AS reason
  FROM c)
WHERE reason IS NOT NULL
