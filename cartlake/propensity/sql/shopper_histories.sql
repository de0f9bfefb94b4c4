-- Each shopper's past at two cutoffs, and whether they bought electronics in the 28 days from then on.
-- uses: silver_incremental
WITH events AS (
    SELECT
        *,
        unnest([TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01']) AS cutoff,
        coalesce(event_type = 'finalizar_compra', false) AS buys,
        coalesce(product_id IN (SELECT product_id FROM products WHERE category = 'Eletrônicos'), false) AS electronics
    FROM silver_incremental
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
buyers AS (
    SELECT DISTINCT cutoff, user_id, 1 AS bought
    FROM events
    WHERE buys AND electronics AND event_time >= cutoff AND event_time < cutoff + INTERVAL 28 DAY
)
SELECT
    CAST(cutoff AS DATE) AS cutoff_date,
    user_id,
    count(*) AS event_count,
    count(*) FILTER (buys) AS purchases,
    count(*) FILTER (buys AND electronics) AS electronics_purchases,
    CAST((epoch_us(cutoff) - epoch_us(max(event_time))) // 86400000000 AS INTEGER) AS idle_days,
    avg(age) AS mean_age,
    avg(monthly_income_k) AS mean_income_k,
    avg(nps_score) AS mean_nps,
    coalesce(max(bought), 0) AS label
FROM events
LEFT JOIN buyers USING (cutoff, user_id)
WHERE event_time < cutoff AND first_landed_at < cutoff
GROUP BY cutoff, user_id
