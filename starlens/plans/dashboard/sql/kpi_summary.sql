-- uses: both_facts
WITH countries AS (
    SELECT country_region FROM mart_customer UNION SELECT NULL
), with_brands AS (
    SELECT *, unnest((SELECT list(brand) FROM (SELECT brand FROM mart_product UNION SELECT NULL)))
               AS brand
    FROM countries
), choices AS (
    SELECT *, unnest([2008, 2009, NULL]) AS calendar_year FROM with_brands
), cells AS (
    SELECT country_region, brand, calendar_year AS in_year,
           sum(sales_amount) AS sales, sum(planned) AS planned
    FROM both_facts
    GROUP BY ALL
), sums AS (
    SELECT c.*,
           sum(sales) FILTER (calendar_year IS NULL OR in_year = calendar_year) AS total_sales,
           sum(planned) FILTER (calendar_year IS NULL OR in_year = calendar_year) AS forecast,
           sum(sales) FILTER (in_year = 2008) AS sales_2008,
           sum(sales) FILTER (in_year = 2009) AS sales_2009
    FROM choices AS c
    LEFT JOIN cells AS f
      ON (c.country_region IS NULL OR c.country_region = f.country_region)
     AND (c.brand IS NULL OR c.brand = f.brand)
    GROUP BY ALL
)
SELECT country_region, brand, calendar_year, total_sales, sales_2009,
       CASE WHEN sales_2008 IS NULL AND sales_2009 IS NULL THEN NULL
            WHEN coalesce(sales_2008, 0) = 0 THEN 0
            ELSE (coalesce(sales_2009, 0) - sales_2008) / sales_2008 END AS growth,
       forecast,
       coalesce(1 - abs((coalesce(total_sales, 0) - forecast) / nullif(forecast, 0)), 1) AS accuracy
FROM sums
