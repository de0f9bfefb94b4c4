-- uses: silver_events, product_dimension
SELECT event.* EXCLUDE (event_id, event_time, product_id), product.category, product.price
FROM silver_events AS event
JOIN (SELECT * FROM products SEMI JOIN product_dimension USING (product_id)) AS product USING (product_id)
