-- The supplier SKU of each code: every full stop removed.
SELECT row_id, stock_code, replace(stock_code, '.', '') AS sku FROM code_sheet WHERE stock_code IS NOT NULL
