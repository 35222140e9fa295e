WITH sales AS (
    SELECT sales_amount AS amount,
           (product_key IN (SELECT product_key FROM mart_product)
            AND customer_key IN (SELECT customer_key FROM mart_customer)
            AND date_key IN (SELECT date_key FROM mart_date)
            AND (sales_amount IS NULL OR sales_amount > 0)) IS TRUE AS sound
    FROM mart_sales
), planned AS (
    SELECT forecast AS amount,
           (brand_key IN (SELECT brand_key FROM mart_brand)
            AND geography_key IN (SELECT geography_key FROM mart_geography)) IS TRUE AS sound
    FROM mart_forecast
)
SELECT 'mart_sales' AS table_name,
       count(*) FILTER (sound) AS loaded_rows,
       count(*) FILTER (NOT sound) AS quarantined_rows,
       sum(amount) FILTER (sound) AS loaded_total,
       sum(amount) FILTER (NOT sound) AS quarantined_total
FROM sales
UNION ALL
SELECT 'mart_forecast', count(*) FILTER (sound), count(*) FILTER (NOT sound),
       sum(amount) FILTER (sound), sum(amount) FILTER (NOT sound)
FROM planned
UNION ALL SELECT 'mart_date', count(*), 0, NULL, NULL FROM mart_date
UNION ALL SELECT 'mart_product', count(*), 0, NULL, NULL FROM mart_product
UNION ALL SELECT 'mart_customer', count(*), 0, NULL, NULL FROM mart_customer
UNION ALL SELECT 'mart_brand', count(*), 0, NULL, NULL FROM mart_brand
UNION ALL SELECT 'mart_geography', count(*), 0, NULL, NULL FROM mart_geography
