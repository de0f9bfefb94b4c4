-- uses: first_arrivals
SELECT
    CAST(event_time AS DATE) AS event_day,
    count(*) AS event_count,
    count(*) FILTER (first_landed_at > event_time + INTERVAL 24 HOURS) AS late_events,
    count(*) FILTER (first_landed_at < event_time) AS early_events,
    CAST(floor(max(epoch_us(first_landed_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds,
    max(first_landed_at) AS complete_at
FROM first_arrivals
WHERE event_time IS NOT NULL
GROUP BY event_day
