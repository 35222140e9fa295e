WITH missing(key_column, missing_key, amount, fact_key) AS (
    SELECT 'product_key', product_key, sales_amount, sales_key
    FROM mart_sales ANTI JOIN mart_product USING (product_key)
    UNION ALL
    SELECT 'customer_key', customer_key, sales_amount, sales_key
    FROM mart_sales ANTI JOIN mart_customer USING (customer_key)
    UNION ALL
    SELECT 'date_key', date_key, sales_amount, sales_key
    FROM mart_sales ANTI JOIN mart_date USING (date_key)
    UNION ALL
    SELECT 'brand_key', brand_key, forecast, forecast_key
    FROM mart_forecast ANTI JOIN mart_brand USING (brand_key)
    UNION ALL
    SELECT 'geography_key', geography_key, forecast, forecast_key
    FROM mart_forecast ANTI JOIN mart_geography USING (geography_key)
)
SELECT key_column, missing_key, count(*) AS fact_rows, sum(amount) AS amount,
       min(fact_key) AS first_fact_key
FROM missing
GROUP BY ALL
