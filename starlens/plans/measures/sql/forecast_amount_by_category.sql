-- uses: counted_forecast
SELECT category, continent, calendar_year, sum(forecast) AS forecast, count(*) AS forecast_rows
FROM counted_forecast
JOIN (SELECT DISTINCT category, brand FROM mart_product) USING (brand)
JOIN (SELECT DISTINCT continent, country_region FROM mart_customer) USING (country_region)
GROUP BY ALL
