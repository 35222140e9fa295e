-- uses: both_facts
SELECT country_region,
       sum(sales_amount) FILTER (calendar_year = 2009) AS sales_2009,
       sum(sales_amount) FILTER (calendar_year = 2008) AS sales_2008,
       sum(planned) FILTER (calendar_year = 2009) AS forecast
FROM both_facts
GROUP BY ALL
HAVING coalesce(sales_2009, sales_2008, forecast) IS NOT NULL
