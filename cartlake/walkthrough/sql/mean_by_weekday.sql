SELECT
    'weekday' AS grain,
    CAST(isodow(forecast_date) AS INTEGER) AS period_no,
    dayname(forecast_date) AS period_name,
    count(*) AS row_count,
    avg(temp_max_f) AS mean_value
FROM daily_forecasts
WHERE forecast_date IS NOT NULL AND isfinite(temp_max_f)
GROUP BY ALL
