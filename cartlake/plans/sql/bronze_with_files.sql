-- Each event line's five fields and its file. Only a quoted field without inner quotes is unquoted.
-- uses: event_data_lines
SELECT
    fields[1] AS event_id,
    fields[2] AS user_id,
    fields[3] AS event_type,
    fields[4] AS event_time,
    fields[5] AS payload,
    file_name
FROM (
    SELECT
        file_name,
        [
            nullif(regexp_replace(field, '^"([^"]*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1)
        ] AS fields
    FROM event_data_lines
)
