-- uses: priced_sales
SELECT count(*) AS line_count, sum(sales_amount) AS sales,
       min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT order_date) AS selling_days, count(DISTINCT product_key) AS products,
       count(DISTINCT brand) AS brands, count(DISTINCT category) AS categories,
       count(DISTINCT customer_key) AS customers, count(DISTINCT country_region) AS countries
FROM priced_sales
