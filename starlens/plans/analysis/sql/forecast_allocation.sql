-- uses: planned_cells, sales_lines
WITH basis AS (
    SELECT country_region, brand, product_key, month(calendar_date)::INT AS month_number,
           sum(sales_amount) AS basis_sales
    FROM sales_lines
    WHERE sales_amount > 0 AND calendar_year = 2008
    GROUP BY ALL
)
SELECT country_region, brand, product_key, month_number, basis_sales,
       forecast * coalesce(basis_sales / sum(basis_sales) OVER cell, 1) AS allocated
FROM planned_cells LEFT JOIN basis USING (country_region, brand)
WINDOW cell AS (PARTITION BY country_region, brand)
