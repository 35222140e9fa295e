-- uses: sales_lines, named_forecast
SELECT calendar_year, country_region, brand,
       count(sales_amount) AS line_count, sum(sales_amount) AS sales,
       count(forecast) AS forecast_rows, sum(forecast) AS forecast,
       CASE WHEN calendar_year IS NULL OR country_region IS NULL OR brand IS NULL THEN 'unassigned'
            WHEN line_count > 0 AND forecast_rows > 0 THEN 'both'
            WHEN line_count > 0 THEN 'sales_only'
            ELSE 'forecast_only' END AS status
FROM (FROM sales_lines UNION ALL BY NAME FROM named_forecast WHERE forecast IS NOT NULL)
GROUP BY 1, 2, 3
