-- uses: catalog_data_lines
SELECT
    fields[1] AS product_id,
    fields[2] AS product_name,
    fields[3] AS category,
    TRY_CAST(regexp_extract(replace(fields[4], ',', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DECIMAL(18, 2)) AS price
FROM (
    SELECT [
        nullif(regexp_replace(field, '^"([^"]*)"$', '\1'), '')
        FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)
    ] AS fields
    FROM catalog_data_lines
)
