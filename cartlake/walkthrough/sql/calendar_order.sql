SELECT grain, CAST(period_no AS INTEGER) AS period_no, period_name, count(*) AS row_count, avg(rain_in) AS mean_value
FROM (
    SELECT
        unnest(['month', 'weekday']) AS grain,
        unnest([month(forecast_date), isodow(forecast_date)]) AS period_no,
        unnest([monthname(forecast_date), dayname(forecast_date)]) AS period_name,
        rain_in
    FROM daily_forecasts
    WHERE forecast_date IS NOT NULL AND isfinite(rain_in)
)
GROUP BY ALL
