-- uses: propensity_training_set
WITH cells AS MATERIALIZED (
    SELECT row_no, name, value
    FROM (
        SELECT
            row_number() OVER () AS row_no,
            CAST(COLUMNS(* EXCLUDE (user_id, split, device, os, traffic_source, gender, region)) AS DOUBLE)
        FROM propensity_training_set
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT
    a.name AS column_a,
    b.name AS column_b,
    count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells AS a
JOIN cells AS b ON a.row_no = b.row_no AND a.name < b.name
GROUP BY column_a, column_b
