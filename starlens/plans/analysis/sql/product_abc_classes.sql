WITH products AS (
    SELECT product_key, coalesce(sum(sales_amount) FILTER (sales_amount > 0), 0) AS sales
    FROM mart_product LEFT JOIN mart_sales USING (product_key)
    GROUP BY ALL
), ordered AS (
    SELECT *, row_number() OVER best_first AS sales_position,
           sum(sales) OVER best_first AS so_far, sum(sales) OVER () AS everything
    FROM products
    WINDOW best_first AS (ORDER BY sales DESC, product_key)
)
SELECT product_key, sales, sales_position,
       coalesce(so_far / nullif(everything, 0), 0) AS cumulative_share,
       CASE WHEN sales > 0 AND so_far - sales < everything * 0.8 THEN 'A'
            WHEN sales > 0 AND so_far - sales < everything * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ordered
