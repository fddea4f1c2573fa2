-- Captures that arrived more than an hour after they were fetched.
WITH c AS (SELECT DISTINCT capture_id, run_id, kind, key, fetched_at, ingested_at FROM captures)
SELECT capture_id, run_id, kind, key, fetched_at, ingested_at,
       CAST((epoch_us(ingested_at) - epoch_us(fetched_at)) // 1000000 AS BIGINT) AS delay_seconds
FROM c WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 3600000000
