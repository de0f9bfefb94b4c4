-- uses: trim_text
SELECT event_id, regexp_replace(regexp_replace(payload, '^"', ''), '"$', '') AS payload FROM trim_text
