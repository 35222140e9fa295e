-- The forecast rows that the sales-side dimensions can see.
-- uses: named_forecast
SELECT * FROM named_forecast
WHERE forecast IS NOT NULL
  AND brand IN (SELECT brand FROM mart_product)
  AND country_region IN (SELECT country_region FROM mart_customer)
  AND calendar_year IN (SELECT year(calendar_date) FROM mart_date)
