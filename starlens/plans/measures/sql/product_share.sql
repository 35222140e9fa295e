-- uses: sales_lines
SELECT country_region, calendar_year, brand, product_name, sum(sales_amount) AS sales,
       sum(sales) OVER (PARTITION BY country_region, calendar_year) AS base_sales,
       coalesce(sales / nullif(base_sales, 0), 0) AS sales_share
FROM sales_lines
GROUP BY 1, 2, 3, 4
