SELECT category, product_id, price AS list_price FROM products
