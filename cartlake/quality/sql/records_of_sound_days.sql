-- The distinct records that landed on a day without an unreadable event time.
-- uses: cleaned_events, silver_strict_load
SELECT DISTINCT event_id, user_id, event_type, event_time, payload
FROM cleaned_events
WHERE CAST(landed_at AS DATE) IN (SELECT landing_day FROM silver_strict_load WHERE status = 'loaded')
