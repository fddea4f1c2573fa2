-- Every input row with its counting product and search capture in the newest capture's run.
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
  WHERE rn = 1),
run AS (SELECT run_id FROM captures ORDER BY fetched_at DESC, capture_id DESC LIMIT 1),
intake AS (
  SELECT row_number() OVER (ORDER BY source_file, row_no, row_id) AS input_pos, stock_code
  FROM code_sheet WHERE stock_code IS NOT NULL)
SELECT i.input_pos, i.stock_code, d.capture_id AS detail_capture_id, d.ok AS detail_ok,
       s.capture_id AS search_capture_id, s.ok AS search_ok
FROM intake i
LEFT JOIN chosen d ON d.kind = 'detail' AND d.key = replace(i.stock_code, '.', '') AND d.run_id = (SELECT run_id FROM run)
LEFT JOIN chosen s ON s.kind = 'search' AND s.key = i.stock_code AND s.run_id = (SELECT run_id FROM run)
