-- uses: cleaned_events
SELECT event_id, time_text AS event_time, cleaned_events.event_time AS parsed_time FROM cleaned_events
