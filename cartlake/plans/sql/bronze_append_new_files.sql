-- uses: event_data_lines
SELECT
    file_name,
    CAST(ntile(2) OVER (ORDER BY file_name) AS INTEGER) AS run_no,
    (SELECT count(*) FROM event_data_lines AS line WHERE line.file_name = file.file_name) AS bronze_rows
FROM (SELECT DISTINCT file_name FROM event_csv_lines) AS file
