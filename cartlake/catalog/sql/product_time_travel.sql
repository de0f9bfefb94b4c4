WITH winners AS (
    SELECT product_id, product_name, category, price
    FROM product_updates
    WHERE batch_no < (SELECT max(batch_no) FROM product_updates)
    QUALIFY product_id IS NULL
        OR row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT (SELECT greatest(count(DISTINCT batch_no) - 1, 0) FROM product_updates) AS version_no, *
FROM (SELECT * FROM winners UNION ALL SELECT * FROM products ANTI JOIN winners USING (product_id))
