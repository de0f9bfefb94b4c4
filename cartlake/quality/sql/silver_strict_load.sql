-- uses: cleaned_events
WITH days AS (
    SELECT
        CAST(landed_at AS DATE) AS landing_day,
        count(*) AS raw_rows,
        count(time_text) - count(event_time) AS bad_time_rows,
        if(bad_time_rows > 0, 'refused', 'loaded') AS status
    FROM cleaned_events
    GROUP BY landing_day
),
loaded AS (
    SELECT min(CAST(landed_at AS DATE)) AS first_day
    FROM cleaned_events
    WHERE CAST(landed_at AS DATE) IN (SELECT landing_day FROM days WHERE status = 'loaded')
    GROUP BY event_id, user_id, event_type, event_time, payload
)
SELECT *, (SELECT count(*) FROM loaded WHERE first_day = landing_day) AS silver_rows_added FROM days
