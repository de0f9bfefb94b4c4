-- uses: silver_events
WITH gaps AS (
    SELECT
        *,
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTES AS opens
    FROM silver_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    user_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS event_count,
    count(DISTINCT product_id) AS product_count,
    count(*) FILTER (event_type = 'finalizar_compra') AS purchases
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM gaps)
GROUP BY user_id, session_no
