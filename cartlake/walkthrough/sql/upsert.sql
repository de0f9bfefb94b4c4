SELECT product_id, product_name, category, price
FROM product_updates
WHERE product_id IS NOT NULL
QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id)
UNION ALL
SELECT * FROM products ANTI JOIN product_updates USING (product_id)
