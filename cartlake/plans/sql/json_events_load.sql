-- uses: app_records as texts, timed_events as records, typed_payloads
SELECT * EXCLUDE (is_object, time_text) FROM typed_payloads
