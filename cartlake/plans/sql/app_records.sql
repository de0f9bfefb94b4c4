-- The top-level values of the app's lines that are JSON objects, with the payload still as JSON.
SELECT
    body ->> 'event_id' AS event_id,
    body ->> 'user_id' AS user_id,
    body ->> 'event_type' AS event_type,
    body ->> 'event_time' AS event_time,
    CAST(body -> 'payload' AS VARCHAR) AS payload
FROM (SELECT TRY_CAST(line_text AS JSON) AS body FROM event_json_lines)
WHERE json_type(body) = 'OBJECT'
