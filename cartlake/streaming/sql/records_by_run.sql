-- The distinct records that have landed by each of three runs.
-- uses: dealt_bronze as texts, cleaned_events
SELECT DISTINCT run_no, event_id, user_id, event_type, event_time, payload
FROM cleaned_events
JOIN (VALUES (1), (2), (3)) AS runs (run_no) ON delivery_no <= run_no
