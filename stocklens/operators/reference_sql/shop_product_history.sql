-- Versions of each shop product over time.
WITH items AS (
  SELECT response_id, fetched_at, unnest(from_json(body, '["JSON"]')) AS item, generate_subscripts(from_json(body, '["JSON"]'), 1) AS position
  FROM catalog_pages WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
seen AS (
  SELECT CAST(item->>'$.id' AS BIGINT) AS product_id, fetched_at,
         CASE WHEN json_type(item, '$.sku') = 'VARCHAR' THEN item->>'$.sku' END AS sku,
         CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item->>'$.name' END AS name,
         CASE WHEN json_type(item, '$.price1') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(item->>'$.price1' AS DOUBLE) END AS price,
         CASE WHEN json_type(item, '$.stockAmount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(item->>'$.stockAmount' AS DOUBLE) END AS stock,
         CASE WHEN json_type(item, '$.status') IN ('UBIGINT', 'BIGINT') THEN CAST(item->>'$.status' AS BIGINT) END AS status
  FROM items WHERE json_type(item, '$.id') IN ('UBIGINT', 'BIGINT')
  QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at ORDER BY response_id DESC, position) = 1),
marked AS (
  SELECT *, row_number() OVER w > 1 AND (sku, name, price, stock, status) IS NOT DISTINCT FROM
            (lag(sku) OVER w, lag(name) OVER w, lag(price) OVER w, lag(stock) OVER w, lag(status) OVER w) AS same
  FROM seen WINDOW w AS (PARTITION BY product_id ORDER BY fetched_at))
SELECT product_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at) AS valid_to,
       sku, name, price, stock, status
FROM marked WHERE NOT same
