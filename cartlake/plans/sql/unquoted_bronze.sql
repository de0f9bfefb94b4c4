-- Each event line's five fields under standard CSV quoting.
-- uses: event_data_lines
SELECT
    fields[1] AS event_id,
    fields[2] AS user_id,
    fields[3] AS event_type,
    fields[4] AS event_time,
    fields[5] AS payload
FROM (
    SELECT [
        nullif(if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN regexp_extract_all(';' || line_text, ';("(?:[^"]|"")*"?|[^;]*)', 1)
    ] AS fields
    FROM event_data_lines
)
