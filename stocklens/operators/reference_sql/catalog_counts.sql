-- SKU items per (brand, page), per brand and overall.
WITH per AS (
  SELECT brand_id, page,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN len(list_filter(from_json(body, '["JSON"]'), lambda x: json_type(x) = 'OBJECT' AND json_exists(x, '$.sku')))
              ELSE 0 END AS n
  FROM catalog_pages WHERE status = 200)
SELECT brand_id, page, CAST(sum(n) AS BIGINT) AS n_skus FROM per GROUP BY ROLLUP (brand_id, page)
