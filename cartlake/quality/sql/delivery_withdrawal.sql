-- uses: records_of_sound_days as records, gold_events
SELECT * FROM gold_events
