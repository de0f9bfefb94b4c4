SELECT * REPLACE (0 AS price) FROM products
