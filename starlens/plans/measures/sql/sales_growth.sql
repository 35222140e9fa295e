-- uses: sales_lines
WITH yearly AS (
    SELECT country_region, brand, calendar_year, sum(sales_amount) AS sales
    FROM sales_lines
    GROUP BY ALL
)
SELECT *,
       sum(sales) FILTER (calendar_year = 2008) OVER pair AS sales_2008,
       sum(sales) FILTER (calendar_year = 2009) OVER pair AS sales_2009,
       CASE WHEN sales_2008 IS NULL AND sales_2009 IS NULL THEN NULL
            WHEN coalesce(sales_2008, 0) = 0 THEN 0
            ELSE (coalesce(sales_2009, 0) - sales_2008) / sales_2008 END AS growth
FROM yearly
WINDOW pair AS (PARTITION BY country_region, brand)
