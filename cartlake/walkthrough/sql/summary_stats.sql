-- uses: forecast_numbers as cells, exact_statistics
SELECT * FROM exact_statistics
