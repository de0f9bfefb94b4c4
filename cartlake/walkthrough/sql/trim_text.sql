SELECT event_id, trim(payload, ' ') AS payload FROM raw_events
