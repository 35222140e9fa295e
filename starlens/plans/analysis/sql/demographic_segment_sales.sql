SELECT country_region, education, occupation,
       count(DISTINCT customer_key) AS customers,
       count(DISTINCT customer_key) FILTER (sales_amount IS NOT NULL) AS buyers,
       coalesce(sum(sales_amount), 0) AS sales,
       customers / sum(customers) OVER country AS customer_share,
       coalesce(sales / nullif(sum(sales) OVER country, 0), 0) AS sales_share
FROM mart_customer LEFT JOIN mart_sales USING (customer_key)
GROUP BY 1, 2, 3
WINDOW country AS (PARTITION BY country_region)
