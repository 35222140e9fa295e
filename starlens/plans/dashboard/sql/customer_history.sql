-- uses: sales_rows, top_customers
SELECT sales_key, customer_key,
       row_number() OVER (ORDER BY calendar_date NULLS LAST, sales_key) AS line_number,
       calendar_date, product_name, brand, category, quantity, net_price, sales_amount
FROM sales_rows
WHERE customer_key = (SELECT customer_key FROM top_customers WHERE sales_position = 1)
