-- uses: bronze_events as texts, product_dimension as products, gold_events
SELECT * FROM gold_events
