-- uses: tracker_records as texts, timed_events
SELECT * EXCLUDE (time_text, file_name, line_no) FROM timed_events
