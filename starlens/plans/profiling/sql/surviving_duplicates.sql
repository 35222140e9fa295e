-- uses: priced_sales
SELECT first_order, last_order, line_count, product_key, customer_key, order_date,
       ((line_count - 1) * sales_amount)::DECIMAL(28, 2) AS excess_amount
FROM (
    SELECT * EXCLUDE (source_order), min(source_order) AS first_order,
           max(source_order) AS last_order, count(*) AS line_count
    FROM priced_sales
    GROUP BY ALL
)
WHERE line_count > 1
