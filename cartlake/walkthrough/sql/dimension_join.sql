-- uses: silver_events
SELECT event_id, user_id, event_type, event_time, products.* FROM silver_events JOIN products USING (product_id)
