SELECT 5 - bit_count(grouping(continent, country_region, state_name, city, c.customer_key))::INT
           AS level_number,
       continent, country_region, state_name, city, c.customer_key,
       sum(sales_amount) AS sales, count(*) AS line_count
FROM mart_sales AS s LEFT JOIN mart_customer AS c ON s.customer_key = c.customer_key
WHERE sales_amount IS NOT NULL
GROUP BY ROLLUP (continent, country_region, state_name, city, c.customer_key)
HAVING line_count > 0
