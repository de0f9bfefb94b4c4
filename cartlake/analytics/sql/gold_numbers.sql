-- Every numeric cell of Gold.
-- uses: gold_events
SELECT column_name, value
FROM (
    SELECT
        CAST(COLUMNS(* EXCLUDE (user_id, event_type, device, os, traffic_source, gender, region, category)) AS DOUBLE)
    FROM gold_events
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
