-- Distinct product and search page requests for the input codes.
SELECT DISTINCT 'detail' AS kind, replace(stock_code, '.', '') AS key,
       'https://shop.example.com/pds?SKU=' || replace(stock_code, '.', '') || '&ProductQuantity=20000' AS url
FROM code_sheet WHERE stock_code IS NOT NULL
UNION
SELECT DISTINCT 'search', stock_code, 'https://shop.example.com/search?SearchType=all&SearchTerm=' || stock_code
FROM code_sheet WHERE stock_code IS NOT NULL
