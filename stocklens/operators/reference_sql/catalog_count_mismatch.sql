-- Declared catalog size against items received in the newest successful pages.
WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brand_id, page ORDER BY fetched_at DESC, response_id DESC) AS rn
                     FROM catalog_pages WHERE status = 200) WHERE rn = 1),
b AS (SELECT brand_id,
        max(CASE WHEN page = 1 AND regexp_full_match(regexp_replace(regexp_replace(total_count, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(regexp_replace(total_count, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS BIGINT) END) AS declared,
        CAST(sum(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END) AS BIGINT) AS items
      FROM kept GROUP BY brand_id)
SELECT brand_id, declared, items, coalesce(declared = items, false) AS matches FROM b
