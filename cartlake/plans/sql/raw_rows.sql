-- The raw events with their landing time in UTC.
SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at) FROM raw_events
