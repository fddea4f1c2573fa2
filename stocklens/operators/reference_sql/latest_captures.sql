-- Newest capture and newest successful capture per page kind and key.
WITH c AS (SELECT DISTINCT capture_id, run_id, kind, key, status, fetched_at FROM captures),
n AS (SELECT *, row_number() OVER (PARTITION BY kind, key ORDER BY fetched_at DESC, capture_id DESC) AS rn FROM c),
o AS (SELECT kind, key, capture_id AS last_ok_capture_id, fetched_at AS last_ok_at,
             row_number() OVER (PARTITION BY kind, key ORDER BY fetched_at DESC, capture_id DESC) AS rn
      FROM c WHERE status = 200)
SELECT n.kind, n.key, n.capture_id, n.run_id, n.status, n.fetched_at, o.last_ok_capture_id, o.last_ok_at
FROM n LEFT JOIN o ON n.kind = o.kind AND n.key = o.key AND o.rn = 1
WHERE n.rn = 1
