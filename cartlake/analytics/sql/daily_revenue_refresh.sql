-- uses: silver_events
SELECT
    CAST(event_time AS DATE) AS event_day,
    category,
    count(*) AS purchases,
    count(DISTINCT user_id) AS buyers,
    CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS revenue
FROM silver_events
JOIN products USING (product_id)
WHERE event_type = 'finalizar_compra' AND event_time IS NOT NULL
GROUP BY event_day, category
