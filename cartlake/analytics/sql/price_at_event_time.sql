-- uses: silver_events
WITH changes AS (
    SELECT product_id, updated_at AT TIME ZONE 'UTC' AS changed_at, category, price, update_id
    FROM product_updates
    WHERE updated_at IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id, updated_at)
),
dated AS (
    SELECT event_id, user_id, event_type, event_time, event.product_id, category, price, update_id
    FROM (SELECT * FROM silver_events WHERE product_id IS NOT NULL AND event_time IS NOT NULL) AS event
    ASOF LEFT JOIN changes ON event.product_id = changes.product_id AND event_time >= changed_at
)
SELECT * FROM dated WHERE update_id IS NOT NULL
UNION ALL
SELECT event_id, user_id, event_type, event_time, product_id, products.category, products.price, NULL
FROM dated
JOIN products USING (product_id)
WHERE update_id IS NULL
