-- Each distinct record with the time at which it first landed.
-- uses: cleaned_events
SELECT event_id, user_id, event_type, event_time, payload, min(landed_at) AS first_landed_at
FROM cleaned_events
GROUP BY ALL
