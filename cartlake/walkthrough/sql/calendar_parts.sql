SELECT
    location_code,
    forecast_date,
    CAST(isodow(forecast_date) AS INTEGER) AS weekday_no,
    CAST(month(forecast_date) AS INTEGER) AS month_no,
    dayname(forecast_date) AS weekday_name,
    monthname(forecast_date) AS month_name
FROM daily_forecasts
