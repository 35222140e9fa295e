-- Sales lines and counted forecast rows in one list.
-- uses: sales_lines, counted_forecast
SELECT calendar_year, country_region, brand, sales_amount, NULL AS planned FROM sales_lines
UNION ALL
SELECT calendar_year, country_region, brand, NULL, forecast FROM counted_forecast
