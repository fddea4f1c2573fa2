-- Codes listed more than once, with row and workbook counts and the first row in input order.
SELECT stock_code, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       first(row_id ORDER BY source_file, row_no, row_id) AS first_row_id
FROM code_sheet WHERE stock_code IS NOT NULL
GROUP BY stock_code HAVING count(*) >= 2
