-- uses: product_match_report
SELECT report.product_id, min(listed.product_id) AS catalog_id, event_count, purchases
FROM product_match_report AS report
JOIN products AS listed ON lower(trim(listed.product_id, ' ')) = lower(trim(report.product_id, ' '))
WHERE problem = 'unknown'
GROUP BY report.product_id, event_count, purchases
HAVING count(DISTINCT listed.product_id) = 1
