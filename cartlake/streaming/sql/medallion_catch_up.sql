-- uses: records_by_run as records, product_dimension as products, gold_events
SELECT * FROM gold_events
