-- Every numeric cell of the forecasts.
SELECT column_name, value
FROM daily_forecasts
UNPIVOT INCLUDE NULLS (value FOR column_name IN (temp_max_f, temp_min_f, humidity_pct, rain_in, snow_in, wind_mph))
