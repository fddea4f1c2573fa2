-- Input codes brought into the dotted form, if they can be.
WITH plain AS (
  SELECT row_id, stock_code, regexp_replace(translate(stock_code, '０１２３４５６７８９．', '0123456789.'), '[\s\x{0B}\x{85}\p{Z}]', '', 'g') AS t
  FROM code_sheet WHERE stock_code IS NOT NULL),
codes AS (
  SELECT row_id, stock_code,
         CASE WHEN regexp_full_match(t, '([0-9]{8}|[0-9]{3}\.[0-9]{2}\.[0-9]{3})(\.0)?')
              THEN regexp_replace(replace(t, '.', '')[1:8], '(...)(..)(...)', '\1.\2.\3') END AS code
  FROM plain)
SELECT row_id, stock_code, code, CASE WHEN code IS NULL THEN 'rejected' WHEN code = stock_code THEN 'kept' ELSE 'repaired' END AS result
FROM codes
