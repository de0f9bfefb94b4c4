-- uses: catalog_data_lines
WITH split AS (
    SELECT
        *,
        [
            regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)
        ] AS fields
    FROM catalog_data_lines
),
checked AS (
    SELECT
        *,
        CASE
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN trim(fields[1], ' ') = '' THEN 'missing_id'
            WHEN NOT regexp_full_match(fields[4], '[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_price'
        END AS fault
    FROM split
)
SELECT
    file_name,
    line_no,
    line_text,
    coalesce(fault, CASE WHEN count(*) OVER (PARTITION BY fault, fields[1]) > 1 THEN 'repeated_id' END) AS reason
FROM checked
QUALIFY reason IS NOT NULL
