-- uses: sales_lines
SELECT category, customer_key,
       row_number() OVER (PARTITION BY category ORDER BY sum(sales_amount) DESC, customer_key)::INT
           AS sales_position,
       customer_code, customer_name, sum(sales_amount) AS sales,
       sum(if(quarter(calendar_date) = 1, quantity, 0))::BIGINT AS quantity_q1,
       sum(if(quarter(calendar_date) = 2, quantity, 0))::BIGINT AS quantity_q2,
       sum(if(quarter(calendar_date) = 3, quantity, 0))::BIGINT AS quantity_q3,
       sum(if(quarter(calendar_date) = 4, quantity, 0))::BIGINT AS quantity_q4
FROM sales_lines
WHERE has_customer AND category IS NOT NULL
GROUP BY category, customer_key, customer_code, customer_name
QUALIFY sales_position <= 10
