-- uses: sales_lines
SELECT country_region, calendar_year, product_name, sum(sales_amount) AS sales,
       dense_rank() OVER (PARTITION BY country_region, calendar_year ORDER BY sales DESC)::INT
           AS sales_rank
FROM sales_lines
GROUP BY 1, 2, 3
