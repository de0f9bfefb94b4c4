-- The rows of "records" with the payload replaced by is_object and its 13 typed fields.
WITH objects AS (
    SELECT
        * EXCLUDE (payload),
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN CAST(payload AS JSON) END AS body
    FROM records
),
numbers AS (
    SELECT
        *,
        [
            TRY_CAST(regexp_extract(CAST(token AS VARCHAR), '^-?\d+$') AS INTEGER)
            FOR token IN json_extract(
                body,
                ['age', 'click_seconds', 'support_chats', 'active_coupons', 'nps_score', 'days_since_last_visit']
            )
        ] AS integers
    FROM objects
)
SELECT
    * EXCLUDE (body, integers),
    body IS NOT NULL AS is_object,
    body ->> 'product_id' AS product_id,
    body ->> 'device' AS device,
    body ->> 'os' AS os,
    body ->> 'traffic_source' AS traffic_source,
    integers[1] AS age,
    body ->> 'gender' AS gender,
    TRY_CAST(body ->> 'monthly_income_k' AS DECIMAL(18, 2)) AS monthly_income_k,
    body ->> 'region' AS region,
    integers[2] AS click_seconds,
    integers[3] AS support_chats,
    integers[4] AS active_coupons,
    integers[5] AS nps_score,
    integers[6] AS days_since_last_visit
FROM numbers
