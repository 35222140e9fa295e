-- uses: sales_lines, counted_forecast
WITH sums AS (
    SELECT sum(sales_amount) FILTER (calendar_year = 2009) AS sales_2009,
           sum(sales_amount) FILTER (calendar_year = 2008) AS sales_2008,
           (SELECT sum(forecast) FROM counted_forecast
            WHERE calendar_year = 2009 AND brand IN ('Brevalt', 'Quorvane')
              AND country_region IN (
                  SELECT country_region FROM mart_customer
                  WHERE country_region IN ('Kelvarra', 'Dornesk')
                    AND state_name IN ('Central', 'Coastal'))) AS forecast
    FROM sales_lines
    WHERE country_region IN ('Kelvarra', 'Dornesk') AND state_name IN ('Central', 'Coastal')
      AND brand IN ('Brevalt', 'Quorvane')
)
SELECT sales_2009 AS total_sales, sales_2009,
       CASE WHEN sales_2008 IS NULL AND sales_2009 IS NULL THEN NULL
            WHEN coalesce(sales_2008, 0) = 0 THEN 0
            ELSE (coalesce(sales_2009, 0) - sales_2008) / sales_2008 END AS growth,
       forecast,
       coalesce(1 - abs((coalesce(sales_2009, 0) - forecast) / nullif(forecast, 0)), 1) AS accuracy
FROM sums
