-- Codes only in the code sheet or only in the catalog, compared after trimming.
WITH sheet AS (SELECT DISTINCT regexp_replace(regexp_replace(stock_code, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS code FROM code_sheet WHERE stock_code IS NOT NULL),
items AS (SELECT response_id, brand_id, page, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position
  FROM (SELECT *, from_json(body, '["JSON"]') AS items FROM catalog_pages
        WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')),
shop AS (SELECT DISTINCT regexp_replace(regexp_replace(json_extract_string(item, '$.sku'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS code FROM items
         WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.sku') = 'VARCHAR'),
s AS (SELECT code FROM sheet WHERE code <> ''),
c AS (SELECT code FROM shop WHERE code <> '')
SELECT coalesce(s.code, c.code) AS code, s.code IS NOT NULL AS in_sheet, c.code IS NOT NULL AS in_catalog
FROM s FULL OUTER JOIN c ON s.code = c.code
WHERE s.code IS NULL OR c.code IS NULL
