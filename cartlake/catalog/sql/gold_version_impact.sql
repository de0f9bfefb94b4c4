-- uses: gold_events, gold_refresh_after_upsert
SELECT
    category,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_after,
    CAST(coalesce(sum(price) FILTER (is_sale AND NOT is_new), 0) AS DECIMAL(28, 2)) AS revenue_before,
    CAST(coalesce(sum(price) FILTER (is_sale AND is_new), 0) AS DECIMAL(28, 2)) AS revenue_after,
    CAST(revenue_after - revenue_before AS DECIMAL(28, 2)) AS revenue_change
FROM (
    SELECT *, event_type = 'finalizar_compra' AS is_sale
    FROM (SELECT *, false AS is_new FROM gold_events UNION ALL SELECT *, true FROM gold_refresh_after_upsert)
)
GROUP BY category
