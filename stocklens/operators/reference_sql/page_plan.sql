-- Pages of 100 items planned from each first-page response's item-count header.
SELECT response_id, brand_id, fetched_at,
  CAST(CASE WHEN status = 200 AND regexp_full_match(regexp_replace(regexp_replace(total_count, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[+-]?[0-9]+')
                 AND TRY_CAST(regexp_replace(regexp_replace(total_count, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS BIGINT) > 0
            THEN (TRY_CAST(regexp_replace(regexp_replace(total_count, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS BIGINT) + 99) // 100 ELSE 0 END AS INTEGER) AS n_pages
FROM catalog_pages WHERE page = 1
