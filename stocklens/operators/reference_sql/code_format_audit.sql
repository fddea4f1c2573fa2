-- Sheet rows with a missing, blank or malformed code, with the first reason that applies.
SELECT row_id, source_file, row_no, stock_code, reason FROM (
  SELECT *, CASE WHEN stock_code IS NULL THEN 'null'
                 WHEN t = '' THEN 'blank'
                 WHEN NOT regexp_full_match(t, '[0-9]{3}\.[0-9]{2}\.[0-9]{3}') THEN 'bad_format' END AS reason
  FROM (SELECT *, regexp_replace(regexp_replace(stock_code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS t FROM code_sheet))
WHERE reason IS NOT NULL
