-- uses: silver_events
WITH purchases AS (
    SELECT user_id AS buyer, product_id AS bought, event_time AS bought_at
    FROM silver_events
    WHERE event_type = 'finalizar_compra'
),
abandoned AS (
    SELECT user_id, product_id, count(*) AS abandoned_adds, max(event_time) AS last_abandoned_at
    FROM silver_events
    WHERE event_type = 'adicionar_ao_carrinho'
        AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
        AND NOT EXISTS (
            SELECT 1
            FROM purchases
            WHERE buyer = user_id AND bought = product_id
                AND bought_at BETWEEN event_time AND event_time + INTERVAL 24 HOURS
        )
    GROUP BY ALL
)
SELECT
    *,
    EXISTS (
        SELECT 1 FROM purchases WHERE buyer = user_id AND bought = product_id AND bought_at > last_abandoned_at
    ) AS bought_later
FROM abandoned
