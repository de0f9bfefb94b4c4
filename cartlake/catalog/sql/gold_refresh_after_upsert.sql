-- uses: silver_events, product_upsert
SELECT event.* EXCLUDE (event_id, event_time, product_id), product.category, product.price
FROM silver_events AS event
JOIN product_upsert AS product USING (product_id)
