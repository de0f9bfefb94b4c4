-- uses: gold_events
WITH listings AS (
    SELECT product_id, count(*) AS listed FROM products WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT
    (SELECT count(*) FROM raw_events) AS bronze_rows,
    (SELECT count(*) FROM raw_events) - count(*) AS duplicate_rows,
    count(*) AS silver_rows,
    count(*) FILTER (event_time IS NULL) AS null_time_rows,
    count(*) FILTER (
        coalesce(product_id, device, os, traffic_source, gender, region) IS NULL
        AND coalesce(age, click_seconds, support_chats, active_coupons, nps_score, days_since_last_visit) IS NULL
        AND monthly_income_k IS NULL
    ) AS empty_payload_rows,
    count(*) FILTER (product_id IS NULL) AS no_product_rows,
    count(*) FILTER (product_id IS NOT NULL AND listed IS NULL) AS unknown_product_rows,
    (SELECT count(*) FROM products) AS product_rows,
    (SELECT count(*) FROM listings WHERE listed > 1) AS repeated_product_ids,
    CAST(coalesce(sum(listed - 1), 0) AS BIGINT) AS multiplied_rows,
    (SELECT count(*) FROM gold_events) AS gold_rows
FROM silver_events
LEFT JOIN listings USING (product_id)
