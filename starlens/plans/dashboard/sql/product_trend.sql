-- uses: sales_lines, top_products
SELECT l.product_name, strftime(calendar_date, '%Y-%m') AS year_month, sum(sales_amount) AS sales
FROM sales_lines AS l JOIN top_products AS t ON l.product_name IS NOT DISTINCT FROM t.product_name
WHERE calendar_date IS NOT NULL
GROUP BY ALL
