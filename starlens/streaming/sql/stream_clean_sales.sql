-- uses: judged_records, padding
SELECT order_day AS order_date,
       product_key,
       trim(product_name, (FROM padding)) AS product_name,
       trim(brand, (FROM padding)) AS brand,
       customer_key,
       coalesce(trim(customer_name, (FROM padding)), 'Unknown') AS customer_name,
       trim(country_region, (FROM padding)) AS country_region,
       units AS quantity,
       price AS net_price,
       amount AS sales_amount
FROM (SELECT DISTINCT * EXCLUDE (file_id, delivery_id, record_number) FROM judged_records)
WHERE amount IS NOT NULL
