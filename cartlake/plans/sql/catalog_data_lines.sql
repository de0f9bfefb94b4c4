-- The lines of the catalog CSV files that are neither blank nor a file's header.
SELECT *
FROM product_csv_lines
WHERE regexp_matches(line_text, '[^\x00-\x20]')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
