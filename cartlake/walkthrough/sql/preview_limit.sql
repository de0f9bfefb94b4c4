SELECT *
FROM products
ORDER BY price DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST
LIMIT 100
