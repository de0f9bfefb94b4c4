-- uses: records_with_text as records, typed_payloads, declared_fields
WITH states AS (
    SELECT
        field_name,
        CASE
            WHEN NOT is_object THEN 'malformed'
            WHEN (cells ->> field_name) IS NOT NULL THEN 'valid'
            WHEN (TRY_CAST(payload_text AS JSON) ->> field_name) IS NULL THEN 'absent'
            ELSE 'unfit'
        END AS state
    FROM (
        SELECT is_object, payload_text, cells, unnest(json_keys(cells)) AS field_name
        FROM (SELECT is_object, payload_text, to_json(typed) AS cells FROM typed_payloads AS typed)
    )
)
SELECT
    field_name,
    count(*) FILTER (state = 'malformed') AS malformed_rows,
    count(*) FILTER (state = 'absent') AS absent_rows,
    count(*) FILTER (state = 'unfit') AS unfit_rows,
    count(*) FILTER (state = 'valid') AS valid_rows
FROM declared_fields
LEFT JOIN states USING (field_name)
GROUP BY field_name
