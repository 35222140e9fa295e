-- uses: sales_lines, counted_forecast
WITH states AS (
    SELECT *,
           (SELECT sum(sales_amount) FROM sales_lines AS l
            WHERE calendar_year = 2009 AND has_customer
              AND l.country_region IS NOT DISTINCT FROM s.country_region
              AND l.state_name IS NOT DISTINCT FROM s.state_name) AS sales,
           (SELECT sum(f.forecast) FROM counted_forecast AS f
            WHERE calendar_year = 2009 AND f.country_region = s.country_region) AS forecast
    FROM (SELECT DISTINCT country_region, state_name FROM mart_customer) AS s
)
SELECT *,
       coalesce((coalesce(sales, 0) - forecast) / nullif(forecast, 0), 0) AS variance_ratio,
       1 - abs(variance_ratio) AS accuracy
FROM states
WHERE sales IS NOT NULL OR forecast IS NOT NULL
