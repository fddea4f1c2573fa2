-- Share of distinct input codes whose product page each run requested.
WITH codes AS (SELECT DISTINCT stock_code FROM code_sheet WHERE stock_code IS NOT NULL),
n AS (SELECT count(*) AS n_codes FROM codes),
f AS (SELECT c.run_id, count(*) AS n_fetched
      FROM codes JOIN (SELECT DISTINCT run_id, key FROM captures WHERE kind = 'detail') c
        ON c.key = replace(codes.stock_code, '.', '')
      GROUP BY c.run_id)
SELECT r.run_id, n.n_codes, coalesce(f.n_fetched, 0) AS n_fetched,
       CASE WHEN n.n_codes > 0 THEN coalesce(f.n_fetched, 0) / n.n_codes END AS share
FROM report_runs r CROSS JOIN n LEFT JOIN f ON f.run_id = r.run_id
