-- uses: timely_records as records, user_sessions
SELECT * EXCLUDE (product_count) FROM user_sessions
