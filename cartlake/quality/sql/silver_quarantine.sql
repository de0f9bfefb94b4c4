-- uses: cleaned_events as records, typed_payloads
SELECT
    event_id,
    user_id,
    event_type,
    time_text AS event_time,
    raw_payload AS payload,
    landed_at,
    CASE
        WHEN coalesce(trim(event_id, ' '), '') = '' THEN 'missing_event_id'
        WHEN coalesce(trim(user_id, ' '), '') = '' THEN 'missing_user_id'
        WHEN coalesce(trim(event_type, ' '), '') = '' THEN 'missing_event_type'
        WHEN typed_payloads.event_time IS NULL THEN 'bad_time'
        WHEN NOT is_object THEN 'bad_payload'
    END AS reason
FROM typed_payloads
WHERE reason IS NOT NULL
