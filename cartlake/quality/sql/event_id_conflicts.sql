-- uses: silver_events
WITH variants AS (
    SELECT event_id, to_json(event) AS cells FROM silver_events AS event
    WHERE event_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY event_id) > 1
),
cell_values AS (
    SELECT event_id, cells, unnest(json_keys(cells)) AS name, generate_subscripts(json_keys(cells), 1) AS place
    FROM variants
),
differing AS (
    SELECT event_id, name, place
    FROM cell_values
    GROUP BY event_id, name, place
    HAVING count(DISTINCT [cells ->> name]) > 1
)
SELECT
    event_id,
    count(*) AS silver_rows,
    count(DISTINCT cells) AS distinct_rows,
    coalesce(
        (SELECT string_agg(name, ',' ORDER BY place) FROM differing WHERE differing.event_id = variants.event_id), ''
    ) AS differing_columns
FROM variants
GROUP BY event_id
