-- uses: tracker_records as texts, timed_events
SELECT
    line.file_name,
    line_text,
    record.* EXCLUDE (time_text, file_name, line_no),
    record.line_no IS NOT NULL AS is_record
FROM event_log_lines AS line
LEFT JOIN timed_events AS record ON line.file_name = record.file_name AND line.line_no = record.line_no
WHERE regexp_matches(line_text, '[^\x00-\x20]')
