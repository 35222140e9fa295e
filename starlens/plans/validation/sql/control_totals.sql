SELECT 'mart_sales' AS table_name, count(*) AS row_count, sum(sales_amount) AS total,
       NULL::DATE AS first_date, NULL::DATE AS last_date
FROM mart_sales
UNION ALL SELECT 'mart_forecast', count(*), sum(forecast), NULL, NULL FROM mart_forecast
UNION ALL SELECT 'mart_date', count(*), NULL, min(calendar_date), max(calendar_date) FROM mart_date
UNION ALL SELECT 'mart_product', count(*), NULL, NULL, NULL FROM mart_product
UNION ALL SELECT 'mart_customer', count(*), NULL, NULL, NULL FROM mart_customer
UNION ALL SELECT 'mart_brand', count(*), NULL, NULL, NULL FROM mart_brand
UNION ALL SELECT 'mart_geography', count(*), NULL, NULL, NULL FROM mart_geography
