-- uses: collapse_doubled_quotes as records, typed_payloads
SELECT * FROM typed_payloads
