-- The user and the time text of each row of the three event feeds.
-- uses: bronze_events, app_records, tracker_records
SELECT 'csv' AS feed, user_id, event_time FROM bronze_events
UNION ALL
SELECT 'json', user_id, event_time FROM app_records
UNION ALL
SELECT 'log', user_id, event_time FROM tracker_records
