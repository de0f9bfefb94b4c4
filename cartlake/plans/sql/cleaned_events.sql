-- Every raw row with its time typed and its payload cleaned. The original is kept as raw_payload.
-- uses: raw_rows as texts, timed_events
SELECT
    * REPLACE (replace(regexp_replace(regexp_replace(trim(payload, ' '), '^"', ''), '"$', ''), '""', '"') AS payload),
    payload AS raw_payload
FROM timed_events
