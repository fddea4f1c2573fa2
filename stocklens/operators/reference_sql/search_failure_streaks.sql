-- Input codes whose chosen search attempt failed in each of their runs after the last good one.
WITH picked AS (
  SELECT run_id, key, fetched_at, coalesce(status = 200, false) AS ok,
    row_number() OVER (PARTITION BY run_id, key ORDER BY
        CASE WHEN status = 200 THEN 0 ELSE 1 END,
        CASE WHEN status = 200 THEN attempt ELSE -attempt END,
        CASE WHEN status = 200 THEN epoch_us(fetched_at) ELSE -epoch_us(fetched_at) END,
        CASE WHEN status = 200 THEN capture_id ELSE -capture_id END) AS rn
  FROM (SELECT DISTINCT capture_id, run_id, kind, key, attempt, status, fetched_at
        FROM captures WHERE attempt <= 3 AND kind = 'search')),
code_runs AS (
  SELECT c.stock_code, p.run_id, p.ok,
    row_number() OVER (PARTITION BY c.stock_code ORDER BY p.fetched_at, p.run_id) AS seq
  FROM (SELECT DISTINCT stock_code FROM code_sheet WHERE stock_code IS NOT NULL) c
  JOIN picked p ON p.key = c.stock_code AND p.rn = 1),
last_ok AS (
  SELECT stock_code, max(seq) FILTER (WHERE ok) AS ok_seq, arg_max(run_id, seq) FILTER (WHERE ok) AS ok_run
  FROM code_runs GROUP BY stock_code)
SELECT r.stock_code, count(*) AS n_failed_runs, arg_max(r.run_id, r.seq) AS last_failed_run,
       any_value(l.ok_run) AS last_ok_run
FROM code_runs r JOIN last_ok l USING (stock_code)
WHERE r.seq > coalesce(l.ok_seq, 0)
GROUP BY r.stock_code
