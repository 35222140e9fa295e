-- uses: sales_lines
SELECT brand, sum(sales_amount) AS sales,
       coalesce(sales / nullif(sum(sales) OVER (), 0), 0) AS sales_share
FROM sales_lines
GROUP BY brand
