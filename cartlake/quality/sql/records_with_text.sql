-- Each distinct record's payload twice: one copy to be typed, and one to stay text.
-- uses: distinct_rows
SELECT payload, payload AS payload_text FROM distinct_rows
