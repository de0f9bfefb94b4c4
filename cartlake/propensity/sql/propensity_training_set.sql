-- uses: gold_events
SELECT
    * EXCLUDE (event_type, category, price),
    if(event_type = 'finalizar_compra' AND category = 'Eletrônicos', 1, 0) AS label,
    if(user_id LIKE '%0' OR user_id LIKE '%5', 'test', 'train') AS split
FROM gold_events
