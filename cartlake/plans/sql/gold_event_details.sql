-- uses: silver_events
SELECT event.*, product.* EXCLUDE (product_id), product.product_id IS NOT NULL AS has_product
FROM silver_events AS event
LEFT JOIN products AS product ON event.product_id = product.product_id
