-- uses: merged_products
SELECT * FROM merged_products
