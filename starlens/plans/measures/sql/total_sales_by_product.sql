SELECT 4 - bit_count(grouping(category, subcategory, brand, p.product_key))::INT AS level_number,
       category, subcategory, brand, p.product_key,
       sum(sales_amount) AS sales, count(*) AS line_count
FROM mart_sales AS s LEFT JOIN mart_product AS p ON s.product_key = p.product_key
WHERE sales_amount IS NOT NULL
GROUP BY ROLLUP (category, subcategory, brand, p.product_key)
HAVING line_count > 0
