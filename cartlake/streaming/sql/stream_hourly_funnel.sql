-- uses: timely_records as records, silver_events
SELECT
    date_trunc('hour', event_time) AS hour_start,
    category,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'visualizar_produto') AS view_count,
    count(*) FILTER (event_type = 'adicionar_ao_carrinho') AS cart_adds,
    count(*) FILTER (event_type = 'finalizar_compra') AS purchases,
    CAST(coalesce(sum(price) FILTER (event_type = 'finalizar_compra'), 0) AS DECIMAL(28, 2)) AS revenue
FROM silver_events
JOIN products USING (product_id)
GROUP BY hour_start, category
