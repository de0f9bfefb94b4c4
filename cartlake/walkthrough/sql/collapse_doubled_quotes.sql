-- uses: strip_outer_quotes
SELECT event_id, replace(payload, '""', '"') AS payload FROM strip_outer_quotes
