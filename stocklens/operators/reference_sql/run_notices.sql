-- The outbox of notices per run, event and recipient.
WITH ev AS (SELECT run_id, run_date, n_products, error,
                   unnest(CASE WHEN error IS NULL THEN ['started', 'finished', 'report'] ELSE ['started', 'failed'] END) AS event
            FROM report_runs),
p AS (SELECT DISTINCT event, lower(regexp_replace(regexp_replace(recipient, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '')) AS recipient FROM recipients)
SELECT ev.run_id, ev.event, p.recipient, 'Supplier stock report' AS subject,
  CASE ev.event WHEN 'started' THEN 'Report run started: ' || ev.n_products || ' products to look up.'
                WHEN 'finished' THEN 'Report run complete: ' || ev.n_products || ' products looked up.'
                WHEN 'report' THEN 'Attached: prices and stock of all products in this run.'
                ELSE 'Report run stopped before its end. Reason: ' || coalesce(ev.error, '') END AS body,
  CASE WHEN ev.event = 'report' THEN strftime(ev.run_date, '%Y_%m_%d') || ' supplier stock report.xlsx' END AS attachment
FROM ev JOIN p ON ev.event = p.event
