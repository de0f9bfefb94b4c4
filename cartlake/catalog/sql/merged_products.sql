-- The products after all changes, with the change that wrote each row.
-- uses: winning_updates
SELECT product_id, product_name, category, price, update_id FROM winning_updates
UNION ALL
SELECT product_id, product_name, category, price, NULL FROM products ANTI JOIN winning_updates USING (product_id)
