-- uses: cleaned_events as records, typed_payloads
SELECT
    date_trunc('hour', landed_at) AS landing_hour,
    count(*) AS raw_rows,
    count(*) FILTER (event_time IS NULL) AS bad_time_rows,
    count(*) FILTER (NOT is_object) AS bad_payload_rows,
    count(product_id) FILTER (
        product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    ) AS unknown_product_rows
FROM typed_payloads
GROUP BY landing_hour
