-- Failed catalog requests and whether a later success recovered the page.
SELECT f.response_id, f.brand_id, f.page, f.status, f.fetched_at,
  EXISTS (SELECT 1 FROM catalog_pages o WHERE o.status = 200 AND o.brand_id = f.brand_id
          AND o.page = f.page AND o.fetched_at > f.fetched_at) AS recovered
FROM catalog_pages f WHERE f.status <> 200
