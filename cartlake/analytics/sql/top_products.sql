-- uses: silver_events
SELECT
    category,
    CAST(row_number() OVER by_revenue AS INTEGER) AS rank_no,
    product_id,
    min(product_name) AS product_name,
    count(*) AS purchases,
    CAST(coalesce(sum(price), 0) AS DECIMAL(28, 2)) AS revenue
FROM silver_events
JOIN products USING (product_id)
WHERE event_type = 'finalizar_compra'
GROUP BY category, product_id
WINDOW by_revenue AS (PARTITION BY category ORDER BY coalesce(sum(price), 0) DESC, product_id)
QUALIFY rank_no <= 10
