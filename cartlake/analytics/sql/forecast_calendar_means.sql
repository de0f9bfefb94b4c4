-- uses: mean_by_weekday, mean_by_month
SELECT * RENAME (row_count AS forecast_count, mean_value AS mean_temp_max_f)
FROM (SELECT * FROM mean_by_weekday UNION ALL SELECT * FROM mean_by_month)
