-- uses: feed_rows as texts, timed_events
SELECT
    CAST(event_time AS DATE) AS event_day,
    count(*) FILTER (feed = 'csv') AS csv_rows,
    count(*) FILTER (feed = 'json') AS json_rows,
    count(*) FILTER (feed = 'log') AS log_rows,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (feeds > 1) AS multi_feed_users
FROM (SELECT *, count(DISTINCT feed) OVER (PARTITION BY CAST(event_time AS DATE), user_id) AS feeds FROM timed_events)
GROUP BY event_day
