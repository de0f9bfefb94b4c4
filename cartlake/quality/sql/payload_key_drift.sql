-- uses: cleaned_events, declared_fields
SELECT
    key_name,
    key_name IN (SELECT field_name FROM declared_fields) AS is_declared,
    count(*) AS row_count,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM (SELECT unnest(list_distinct(json_keys(TRY_CAST(payload AS JSON)))) AS key_name, landed_at FROM cleaned_events)
GROUP BY key_name
