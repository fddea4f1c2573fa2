-- Per run: products, elapsed minutes, product pages fetched or failed, first and last fetch.
WITH c AS (SELECT DISTINCT capture_id, run_id, kind, key, status, fetched_at FROM captures),
k AS (SELECT run_id, kind, key, coalesce(bool_or(status = 200), false) AS any_ok FROM c GROUP BY run_id, kind, key),
s AS (SELECT run_id, count(*) AS n_captures, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch FROM c GROUP BY run_id),
d AS (SELECT run_id, count(*) FILTER (WHERE kind = 'detail' AND any_ok) AS n_detail_ok,
             count(*) FILTER (WHERE kind = 'detail' AND NOT any_ok) AS n_detail_failed FROM k GROUP BY run_id),
e AS (SELECT run_id, epoch_us(finished_at) - epoch_us(started_at) AS us FROM report_runs)
SELECT r.run_id, r.run_date, r.n_products,
  CASE WHEN r.finished_at IS NOT NULL
       THEN CAST(sign(e.us) * ((abs(e.us) + 300000) // 600000) / 100.0 AS DECIMAL(18, 2)) END AS elapsed_minutes,
  coalesce(s.n_captures, 0) AS n_captures, coalesce(d.n_detail_ok, 0) AS n_detail_ok,
  coalesce(d.n_detail_failed, 0) AS n_detail_failed, s.first_fetch, s.last_fetch
FROM report_runs r JOIN e ON e.run_id = r.run_id
LEFT JOIN s ON s.run_id = r.run_id LEFT JOIN d ON d.run_id = r.run_id
