-- uses: raw_rows
SELECT event_id, user_id, event_type, event_time, payload, min(landed_at) AS landed_at
FROM raw_rows
GROUP BY ALL
