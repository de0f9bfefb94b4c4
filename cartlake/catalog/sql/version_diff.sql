-- uses: product_dimension
WITH sides AS (
    SELECT
        side,
        product_id,
        count(*) AS row_count,
        list_sort(list(to_json({'name': product_name, 'category': category, 'price': price}))) AS whole_rows,
        list_sort(list(DISTINCT to_json([product_name]))) AS product_names,
        list_sort(list(DISTINCT to_json([category]))) AS categories,
        list_sort(list(DISTINCT to_json([price]))) AS prices
    FROM (SELECT 'old' AS side, * FROM products UNION ALL SELECT 'new', * FROM product_dimension)
    GROUP BY side, product_id
)
SELECT
    coalesce(a.product_id, b.product_id) AS product_id,
    CASE WHEN a.side IS NULL THEN 'inserted' WHEN b.side IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
    coalesce(a.row_count, 0) AS rows_before,
    coalesce(b.row_count, 0) AS rows_after,
    a.product_names <> b.product_names AS name_changed,
    a.categories <> b.categories AS category_changed,
    a.prices <> b.prices AS price_changed
FROM (SELECT * FROM sides WHERE side = 'old') AS a
FULL JOIN (SELECT * FROM sides WHERE side = 'new') AS b ON a.product_id IS NOT DISTINCT FROM b.product_id
WHERE a.whole_rows IS DISTINCT FROM b.whole_rows
