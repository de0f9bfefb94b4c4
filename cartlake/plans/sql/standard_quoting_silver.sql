-- uses: unquoted_bronze as texts, timed_events as cleaned_events, silver_events
SELECT * FROM silver_events
