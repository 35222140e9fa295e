-- uses: judged_sales
WITH cells AS (
    SELECT source_order, name, text
    FROM judged_sales
    UNPIVOT (text FOR name IN (product_name, brand, color, subcategory, category, customer_code,
                               customer_name, education, occupation, continent, city, state_name,
                               country_region, order_date))
), compared AS (
    SELECT a.name AS column_a, b.name AS column_b, a.text = b.text AS same
    FROM cells AS a JOIN cells AS b ON a.source_order = b.source_order AND a.name < b.name
), names AS (
    SELECT column_name FROM information_schema.columns
    WHERE table_name = 'sales_export' AND data_type = 'VARCHAR'
), pairs(column_a, column_b) AS (
    FROM names AS a JOIN names AS b ON a.column_name < b.column_name
)
SELECT column_a, column_b, count(same) AS filled_rows, count(*) FILTER (same) AS equal_rows,
       equal_rows / nullif(filled_rows, 0) AS match_share,
       equal_rows > 0 AND equal_rows = (SELECT count(*) FROM judged_sales) AS is_twin
FROM pairs LEFT JOIN compared USING (column_a, column_b)
GROUP BY column_a, column_b
