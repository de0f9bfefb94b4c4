-- uses: gold_events
SELECT
    category,
    count(*) FILTER (event_type = 'visualizar_produto') AS view_count,
    count(*) FILTER (event_type = 'adicionar_ao_carrinho') AS cart_adds,
    count(*) FILTER (event_type = 'finalizar_compra') AS purchases,
    count(DISTINCT user_id) FILTER (event_type = 'visualizar_produto') AS viewers,
    count(DISTINCT user_id) FILTER (event_type = 'adicionar_ao_carrinho') AS cart_users,
    count(DISTINCT user_id) FILTER (event_type = 'finalizar_compra') AS buyers,
    CAST(coalesce(sum(price) FILTER (event_type = 'finalizar_compra'), 0) AS DECIMAL(28, 2)) AS revenue,
    purchases / nullif(view_count, 0) AS conversion
FROM gold_events
GROUP BY category
