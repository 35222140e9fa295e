-- uses: sales_lines
SELECT selection_type, selection, product_name,
       dense_rank() OVER (PARTITION BY selection_type, selection ORDER BY sales DESC)::INT
           AS sales_rank,
       sales,
       coalesce(sales / nullif((SELECT sum(sales_amount) FROM sales_lines), 0), 0) AS sales_share
FROM (
    SELECT selection_type, selection, product_name, sum(sales_amount) AS sales
    FROM sales_lines UNPIVOT (selection FOR selection_type IN (category, brand))
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
