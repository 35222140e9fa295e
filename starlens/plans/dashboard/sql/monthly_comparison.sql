-- uses: sales_lines
SELECT country_region, month(calendar_date)::INT AS month_number,
       strftime(calendar_date, '%b') AS month_short,
       sum(sales_amount) FILTER (calendar_year = 2008) AS sales_2008,
       sum(sales_amount) FILTER (calendar_year = 2009) AS sales_2009
FROM sales_lines
WHERE calendar_year IN (2008, 2009)
GROUP BY ALL
