-- uses: priced_sales
SELECT order_date, country_region, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(sales_amount) AS sales
FROM priced_sales
GROUP BY ALL
