-- Each product id's newest change, and every change without an id.
SELECT *
FROM product_updates
QUALIFY product_id IS NULL
    OR row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
