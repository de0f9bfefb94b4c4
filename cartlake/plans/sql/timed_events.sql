-- The rows of "texts" with event_time read as a UTC timestamp, and the text kept as time_text.
SELECT
    * REPLACE (
        CASE
            WHEN regexp_full_match(trim(event_time), '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
                THEN TRY_CAST(trim(event_time) AS TIMESTAMP)
            WHEN regexp_full_match(trim(event_time), '\d{4}-\d\d-\d\d[ T][\d:.]+(Z|[+-]\d\d(:?\d\d)?)')
                THEN TRY_CAST(trim(event_time) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END AS event_time
    ),
    event_time AS time_text
FROM texts
