-- uses: sales_lines
WITH products AS (
    SELECT brand, product_key,
           sum(sales_amount) FILTER (calendar_year = 2008) AS s8,
           sum(sales_amount) FILTER (calendar_year = 2009) AS s9,
           sum(quantity) FILTER (calendar_year = 2008) AS q8,
           sum(quantity) FILTER (calendar_year = 2009) AS q9
    FROM sales_lines
    WHERE quantity > 0 AND sales_amount > 0 AND has_product AND calendar_year IN (2008, 2009)
    GROUP BY ALL
)
SELECT brand,
       coalesce(sum(s8), 0) AS sales_2008,
       coalesce(sum(s9), 0) AS sales_2009,
       coalesce(sum(s9) FILTER (s8 IS NULL), 0) AS new_sales,
       coalesce(sum(s8) FILTER (s9 IS NULL), 0) AS lost_sales,
       coalesce(sum((q9 - q8) * (s8 / q8)), 0) AS volume_effect,
       coalesce(sum((s9 / q9 - s8 / q8) * q9), 0) AS price_effect
FROM products
GROUP BY brand
