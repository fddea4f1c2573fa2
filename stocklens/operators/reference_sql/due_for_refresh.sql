-- Codes with no good product capture, or only one at least six days old, at the newest fetch time.
WITH ref_time AS (SELECT max(fetched_at) AS t FROM captures),
ok AS (SELECT key, max(fetched_at) AS last_ok FROM captures
       WHERE kind = 'detail' AND status = 200 AND fetched_at <= (SELECT t FROM ref_time) GROUP BY key),
codes AS (SELECT DISTINCT stock_code FROM code_sheet WHERE stock_code IS NOT NULL)
SELECT codes.stock_code, ok.last_ok
FROM codes LEFT JOIN ok ON ok.key = replace(codes.stock_code, '.', '')
WHERE ok.last_ok IS NULL OR ok.last_ok <= (SELECT t FROM ref_time) - INTERVAL 6 DAY
