-- The names of the payload's declared fields.
SELECT unnest([
    'product_id', 'device', 'os', 'traffic_source', 'age', 'gender', 'monthly_income_k', 'region',
    'click_seconds', 'support_chats', 'active_coupons', 'nps_score', 'days_since_last_visit'
]) AS field_name
