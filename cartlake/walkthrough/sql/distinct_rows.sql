-- uses: cleaned_events
SELECT DISTINCT event_id, user_id, event_type, event_time, payload FROM cleaned_events
