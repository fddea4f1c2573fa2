-- Non-null codes as typed, numbered in input order.
SELECT row_number() OVER (ORDER BY source_file, row_no, row_id) AS input_pos, source_file, row_no, stock_code
FROM code_sheet WHERE stock_code IS NOT NULL
