-- The tracker's lines that have five non-empty fields, with the time still as text.
SELECT
    nullif(fields[1], '-') AS event_time,
    nullif(fields[2], '-') AS event_type,
    nullif(fields[3], '-') AS user_id,
    nullif(fields[4], '-') AS product_id,
    TRY_CAST(regexp_extract(fields[5], '^[+-]?[0-9]+$') AS INTEGER) AS click_seconds,
    file_name,
    line_no
FROM (SELECT *, string_split(line_text, ' ') AS fields FROM event_log_lines)
WHERE len(fields) = 5 AND NOT list_contains(fields, '')
