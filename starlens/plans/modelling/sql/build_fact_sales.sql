-- uses: priced_sales
SELECT row_number() OVER (ORDER BY source_order) AS sales_key,
       strftime(order_date, '%Y%m%d')::BIGINT AS date_key,
       product_key, customer_key, quantity, net_price, sales_amount
FROM priced_sales
