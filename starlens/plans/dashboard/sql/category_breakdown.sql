-- uses: sales_lines
SELECT 2 - bit_count(grouping(category, subcategory))::INT AS level_number,
       category, subcategory, sum(sales_amount) AS sales
FROM sales_lines
GROUP BY ROLLUP (category, subcategory)
HAVING count(*) > 0
