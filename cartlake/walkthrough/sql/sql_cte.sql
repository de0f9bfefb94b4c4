SELECT
    location_code,
    count(DISTINCT forecast_date) AS days,
    count(DISTINCT forecast_date) FILTER (rain_in >= 0.1) AS rainy_days,
    rainy_days / days AS rainy_share
FROM daily_forecasts
WHERE forecast_date IS NOT NULL
GROUP BY location_code
