-- uses: propensity_training_set
WITH train AS (SELECT * FROM propensity_training_set WHERE split = 'train'),
vocabularies AS (
    SELECT attribute, list(value ORDER BY occurrences DESC, value) AS known
    FROM (
        SELECT attribute, value, count(*) AS occurrences
        FROM train UNPIVOT (value FOR attribute IN (device, os, traffic_source, gender, region))
        GROUP BY attribute, value
    )
    GROUP BY attribute
),
coded AS (
    SELECT
        *,
        [
            CAST(coalesce(list_position(known[pair[1]], pair[2]) - 1, len(known[pair[1]]), 0) AS INTEGER)
            FOR pair IN [
                ['device', device], ['os', os], ['traffic_source', traffic_source],
                ['gender', gender], ['region', region]
            ]
        ] AS codes
    FROM (SELECT *, (SELECT map(list(attribute), list(known)) FROM vocabularies) AS known FROM propensity_training_set)
)
SELECT
    user_id,
    label,
    split,
    codes[1] AS device_code,
    codes[2] AS os_code,
    codes[3] AS traffic_source_code,
    coalesce(age, (SELECT avg(age) FROM train), 0) AS age,
    codes[4] AS gender_code,
    coalesce(monthly_income_k, (SELECT avg(monthly_income_k) FROM train), 0) AS monthly_income_k,
    codes[5] AS region_code,
    coalesce(click_seconds, (SELECT avg(click_seconds) FROM train), 0) AS click_seconds,
    coalesce(support_chats, (SELECT avg(support_chats) FROM train), 0) AS support_chats,
    coalesce(active_coupons, (SELECT avg(active_coupons) FROM train), 0) AS active_coupons,
    coalesce(nps_score, (SELECT avg(nps_score) FROM train), 0) AS nps_score,
    coalesce(days_since_last_visit, (SELECT avg(days_since_last_visit) FROM train), 0) AS days_since_last_visit
FROM coded
