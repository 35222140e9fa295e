-- uses: merge_order_lines
SELECT year_month, product_name,
       dense_rank() OVER (PARTITION BY year_month ORDER BY sales DESC)::INT AS sales_rank, sales
FROM (
    SELECT strftime(order_date, '%Y-%m') AS year_month, product_name, sum(sales_amount) AS sales
    FROM merge_order_lines LEFT JOIN mart_product USING (product_key)
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
