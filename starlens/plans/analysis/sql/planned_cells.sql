-- The 2009 forecast per country and brand.
-- uses: counted_forecast
SELECT country_region, brand, sum(forecast) AS forecast
FROM counted_forecast
WHERE calendar_year = 2009
GROUP BY ALL
