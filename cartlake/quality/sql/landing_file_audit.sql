WITH lines AS (
    SELECT 'events' AS feed, ';' AS mark, 5 AS declared, 'event_id;user_id;event_type;event_time;payload' AS header, *
    FROM event_csv_lines
    UNION ALL
    SELECT 'products', ',', 4, 'product_id,product_name,category,price', *
    FROM product_csv_lines
),
measured AS (
    SELECT
        *,
        regexp_full_match(line_text, '[ \t]*') AS is_blank,
        row_number() OVER (PARTITION BY feed, file_name, is_blank ORDER BY line_no) AS place,
        string_split(line_text, '"')[1:-:2] AS outside_quotes,
        list_sum([len(string_split(stretch, mark)) - 1 FOR stretch IN outside_quotes]) + 1 AS fields
    FROM lines
)
SELECT
    feed,
    file_name,
    count(*) AS line_count,
    count(*) FILTER (is_blank) AS blank_lines,
    bool_or(place = 1 AND line_text = header) AS header_ok,
    count(*) FILTER (NOT is_blank AND place > 1) AS data_lines,
    count(*) FILTER (NOT is_blank AND place > 1 AND fields < declared) AS short_lines,
    count(*) FILTER (NOT is_blank AND place > 1 AND fields > declared) AS long_lines
FROM measured
GROUP BY feed, file_name
