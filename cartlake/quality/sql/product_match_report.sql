-- uses: silver_events
WITH ids AS (
    SELECT
        product_id,
        count(*) AS event_count,
        count(*) FILTER (event_type = 'finalizar_compra') AS purchases,
        (SELECT count(*) FROM products WHERE products.product_id = event.product_id) AS product_rows
    FROM silver_events AS event
    GROUP BY product_id
)
SELECT
    product_id,
    CASE WHEN product_id IS NULL THEN 'no_id' WHEN product_rows = 0 THEN 'unknown' ELSE 'repeated' END AS problem,
    event_count,
    purchases,
    product_rows,
    event_count * product_rows AS gold_rows
FROM ids
WHERE product_rows <> 1
