-- Every item with a sku key in successful catalog responses.
SELECT response_id, brand_id, page, CAST(position AS INTEGER) AS position, json_extract_string(item, '$.sku') AS sku
FROM (SELECT response_id, brand_id, page, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position
  FROM (SELECT *, from_json(body, '["JSON"]') AS items FROM catalog_pages
        WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'))
WHERE json_type(item) = 'OBJECT' AND json_exists(item, '$.sku')
