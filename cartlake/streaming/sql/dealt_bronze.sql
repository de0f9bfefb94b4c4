-- Bronze's rows, each with the one of three deliveries that its file is dealt to.
-- uses: bronze_with_files
SELECT * EXCLUDE (file_name)
FROM bronze_with_files
JOIN (
    SELECT file_name, (row_number() OVER (ORDER BY file_name) - 1) % 3 + 1 AS delivery_no
    FROM (SELECT DISTINCT file_name FROM event_csv_lines)
) USING (file_name)
