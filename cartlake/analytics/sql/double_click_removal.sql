-- uses: silver_events
SELECT *
FROM silver_events
WINDOW same_action AS (
    PARTITION BY
        user_id, event_type, product_id, device, os, traffic_source, age, gender, monthly_income_k, region,
        click_seconds, support_chats, active_coupons, nps_score, days_since_last_visit
    ORDER BY event_time, event_id NULLS FIRST
)
QUALIFY user_id IS NULL OR coalesce(event_time > lag(event_time) OVER same_action + INTERVAL 2 SECONDS, true)
