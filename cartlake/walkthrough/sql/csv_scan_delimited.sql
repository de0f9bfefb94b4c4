-- uses: bronze_events
SELECT * FROM bronze_events
