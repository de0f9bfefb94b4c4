SELECT DISTINCT * FROM products
