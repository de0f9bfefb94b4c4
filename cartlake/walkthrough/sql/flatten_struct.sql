-- uses: cleaned_events as records, typed_payloads
SELECT * EXCLUDE (landed_at, time_text, raw_payload, is_object), landed_at FROM typed_payloads
