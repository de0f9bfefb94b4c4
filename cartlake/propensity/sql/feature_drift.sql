-- uses: silver_events
WITH cells AS (
    SELECT *, attribute_name IN ('device', 'os', 'traffic_source', 'gender', 'region') AS is_text
    FROM (
        SELECT
            CAST(date_trunc('month', event_time) AS DATE) AS month_start,
            CAST(COLUMNS(* EXCLUDE (event_id, user_id, event_type, event_time, product_id)) AS VARCHAR)
        FROM silver_events
        WHERE event_time IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (value FOR attribute_name IN (COLUMNS(* EXCLUDE (month_start))))
),
months AS (
    SELECT month_start, attribute_name, is_text, count(value) AS value_count, count(*) - count(value) AS null_count
    FROM cells
    GROUP BY ALL
),
monthly AS (SELECT month_start, attribute_name, value, count(*) AS occurrences FROM cells GROUP BY ALL),
pooled AS (
    SELECT attribute_name, value, count(*) / sum(count(*)) OVER (PARTITION BY attribute_name) AS share
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY attribute_name, value
),
gaps AS (
    SELECT
        months.*,
        coalesce(occurrences, 0) / nullif(value_count, 0) - share AS gap,
        sum(gap) OVER (PARTITION BY month_start, attribute_name ORDER BY TRY_CAST(value AS DOUBLE)) AS running_gap
    FROM months
    LEFT JOIN pooled USING (attribute_name)
    LEFT JOIN monthly USING (month_start, attribute_name, value)
)
SELECT
    month_start,
    attribute_name,
    value_count,
    null_count,
    if(is_text, sum(abs(gap)) / 2, max(abs(running_gap))) AS distance
FROM gaps
GROUP BY month_start, attribute_name, is_text, value_count, null_count
