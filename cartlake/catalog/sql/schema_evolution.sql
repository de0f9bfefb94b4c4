-- uses: winning_updates
SELECT product_id, product_name, category, price, brand
FROM winning_updates
ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
UNION ALL
SELECT *, NULL FROM products
