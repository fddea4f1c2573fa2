-- SKUs of the brand with most successful responses, in page and array order.
WITH brand AS (SELECT brand_id FROM catalog_pages WHERE status = 200 GROUP BY brand_id ORDER BY count(*) DESC, brand_id LIMIT 1),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brand_id, page ORDER BY fetched_at DESC, response_id DESC) AS rn
                     FROM catalog_pages WHERE status = 200) WHERE rn = 1),
mine AS (SELECT * FROM kept WHERE brand_id = (SELECT brand_id FROM brand)),
np AS (SELECT CASE WHEN regexp_full_match(regexp_replace(regexp_replace(total_count, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace(regexp_replace(total_count, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS BIGINT) > 0
                   THEN (TRY_CAST(regexp_replace(regexp_replace(total_count, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS BIGINT) + 99) // 100 ELSE 0 END AS n_pages
       FROM mine WHERE page = 1),
items AS (SELECT page, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position
          FROM (SELECT *, from_json(body, '["JSON"]') AS items FROM mine
                WHERE json_valid(body) AND json_type(body) = 'ARRAY'))
SELECT page, CAST(position AS INTEGER) AS position, json_extract_string(item, '$.sku') AS sku
FROM items WHERE page <= (SELECT max(n_pages) FROM np)
  AND json_type(item) = 'OBJECT' AND json_exists(item, '$.sku')
