-- uses: silver_events
WITH steps AS (
    SELECT user_id, product_id, event_type, event_time
    FROM silver_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
),
viewed AS (
    SELECT user_id, product_id, min(event_time) AS viewed_at
    FROM steps
    WHERE event_type = 'visualizar_produto'
    GROUP BY ALL
),
carted AS (
    SELECT user_id, product_id, min(event_time) AS carted_at
    FROM steps
    JOIN viewed USING (user_id, product_id)
    WHERE event_type = 'adicionar_ao_carrinho' AND event_time >= viewed_at
    GROUP BY ALL
),
bought AS (
    SELECT user_id, product_id, min(event_time) AS bought_at
    FROM steps
    JOIN carted USING (user_id, product_id)
    WHERE event_type = 'finalizar_compra' AND event_time >= carted_at
    GROUP BY ALL
)
SELECT product_id, count(*) AS viewed_users, count(carted_at) AS carted_users, count(bought_at) AS bought_users
FROM viewed
LEFT JOIN carted USING (user_id, product_id)
LEFT JOIN bought USING (user_id, product_id)
GROUP BY product_id
