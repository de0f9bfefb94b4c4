-- uses: product_dimension
SELECT * FROM product_dimension
