-- uses: gold_events
WITH activity AS (
    SELECT
        user_id,
        count(*) AS event_count,
        min(event_time) AS first_seen,
        max(event_time) AS last_seen,
        any_value(age ORDER BY event_time DESC NULLS LAST, age DESC) AS age,
        any_value(gender ORDER BY event_time DESC NULLS LAST, gender DESC) AS gender,
        any_value(monthly_income_k ORDER BY event_time DESC NULLS LAST, monthly_income_k DESC) AS monthly_income_k,
        any_value(region ORDER BY event_time DESC NULLS LAST, region DESC) AS region
    FROM silver_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
spending AS (
    SELECT user_id, count(*) AS bought, count(*) FILTER (category = 'Eletrônicos') AS electronics, sum(price) AS paid
    FROM gold_events
    WHERE event_type = 'finalizar_compra'
    GROUP BY user_id
)
SELECT
    activity.*,
    coalesce(bought, 0) AS purchases,
    coalesce(electronics, 0) AS electronics_purchases,
    CAST(coalesce(paid, 0) AS DECIMAL(28, 2)) AS spend
FROM activity
LEFT JOIN spending USING (user_id)
