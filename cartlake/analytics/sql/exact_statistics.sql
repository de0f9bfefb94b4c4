-- Exact statistics of "cells", which has one row per column_name and value.
SELECT
    column_name,
    count(value) AS value_count,
    count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    min(value) AS min_value,
    quantile_disc(value, 0.25) AS p25,
    quantile_disc(value, 0.5) AS p50,
    quantile_disc(value, 0.75) AS p75,
    max(value) AS max_value
FROM cells
GROUP BY column_name
