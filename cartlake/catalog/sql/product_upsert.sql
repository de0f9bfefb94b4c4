-- uses: merged_products
SELECT * EXCLUDE (update_id) FROM merged_products
