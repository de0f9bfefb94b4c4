-- uses: propensity_training_set
SELECT
    attribute_name,
    attribute_value,
    count(*) AS row_count,
    count(DISTINCT user_id) AS user_count,
    count(*) FILTER (label = 1) AS positives,
    avg(label) AS rate,
    avg(label) / nullif((SELECT avg(label) FROM propensity_training_set), 0) AS lift
FROM propensity_training_set
UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (device, os, traffic_source, gender, region))
GROUP BY attribute_name, attribute_value
