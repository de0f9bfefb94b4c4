-- uses: gold_events
SELECT
    category,
    traffic_source,
    count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (own_purchases > 1) AS repeat_buyers,
    CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS revenue
FROM (
    SELECT *, count(*) OVER (PARTITION BY category, traffic_source, user_id) AS own_purchases
    FROM gold_events
    WHERE event_type = 'finalizar_compra' AND user_id IS NOT NULL
)
GROUP BY ALL
