-- uses: bronze_events as texts, product_dimension as products, gold_events
SELECT 'bronze' AS layer, 'bronze_events' AS table_name, count(*) AS row_count FROM texts
UNION ALL
SELECT 'bronze', 'product_dimension', count(*) FROM products
UNION ALL
SELECT 'silver', 'silver_events', count(*) FROM silver_events
UNION ALL
SELECT 'gold', 'gold_events', count(*) FROM gold_events
