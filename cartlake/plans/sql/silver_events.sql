-- uses: distinct_rows as records, typed_payloads
SELECT * EXCLUDE (is_object) FROM typed_payloads
