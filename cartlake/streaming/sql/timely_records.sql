-- The distinct records among the raw rows that landed within a day of their time.
-- uses: cleaned_events
SELECT DISTINCT event_id, user_id, event_type, event_time, payload
FROM cleaned_events
WHERE landed_at BETWEEN event_time AND event_time + INTERVAL 24 HOURS
