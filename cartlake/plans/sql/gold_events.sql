-- uses: silver_events
SELECT event.* EXCLUDE (event_id, event_time, product_id), product.category, product.price
FROM silver_events AS event
JOIN products AS product USING (product_id)
