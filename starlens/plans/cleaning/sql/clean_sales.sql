-- uses: judged_sales
SELECT source_order, product_key, product_name, brand, subcategory, category,
       customer_key, customer_code,
       coalesce(customer_name, 'Unknown') AS customer_name,
       coalesce(education, 'Unknown') AS education,
       coalesce(occupation, 'Unknown') AS occupation,
       continent, city, state_name, country_region,
       order_day AS order_date,
       try_cast(trunc(quantity) AS BIGINT) AS quantity,
       round_even(net_price * 10000, 0) / 10000 AS net_price
FROM judged_sales
WHERE reason IS NULL
