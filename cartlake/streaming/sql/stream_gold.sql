-- uses: gold_events
SELECT * FROM gold_events
