-- uses: sales_lines
SELECT product_name, dense_rank() OVER (ORDER BY sales DESC)::INT AS sales_rank, sales,
       coalesce(sales / nullif(sum(sales) OVER (), 0), 0) AS sales_share
FROM (SELECT product_name, sum(sales_amount) AS sales FROM sales_lines GROUP BY ALL)
QUALIFY sales_rank <= 10
