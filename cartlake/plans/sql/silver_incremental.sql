-- uses: first_arrivals as records, typed_payloads
SELECT * EXCLUDE (is_object, first_landed_at), first_landed_at FROM typed_payloads
