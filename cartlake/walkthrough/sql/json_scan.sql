SELECT
    file_name,
    json_type(body) IS NOT DISTINCT FROM 'OBJECT' AS is_record,
    body ->> 'event_id' AS event_id,
    body ->> 'user_id' AS user_id,
    body ->> 'event_type' AS event_type,
    body ->> 'event_time' AS event_time
FROM (SELECT *, TRY_CAST(line_text AS JSON) AS body FROM event_json_lines)
WHERE regexp_matches(line_text, '[^\x00-\x20]')
