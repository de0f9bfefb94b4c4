-- uses: silver_events
SELECT * FROM silver_events
