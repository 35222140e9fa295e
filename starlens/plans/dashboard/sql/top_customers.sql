-- uses: sales_lines, favourite_categories
SELECT customer_key,
       row_number() OVER (ORDER BY sum(sales_amount) DESC, customer_key)::INT AS sales_position,
       customer_code, customer_name, sum(sales_amount) AS sales, top_category,
       sum(if(quarter(calendar_date) = 1, quantity, 0))::BIGINT AS quantity_q1,
       sum(if(quarter(calendar_date) = 2, quantity, 0))::BIGINT AS quantity_q2,
       sum(if(quarter(calendar_date) = 3, quantity, 0))::BIGINT AS quantity_q3,
       sum(if(quarter(calendar_date) = 4, quantity, 0))::BIGINT AS quantity_q4
FROM sales_lines JOIN favourite_categories USING (customer_key)
GROUP BY customer_key, customer_code, customer_name, top_category
QUALIFY sales_position <= 10
