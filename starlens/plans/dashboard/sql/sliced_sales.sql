-- uses: sales_rows
SELECT sales_key, calendar_date, product_key, product_name, brand, category,
       customer_key, country_region, state_name, quantity, sales_amount
FROM sales_rows
WHERE country_region IN ('Kelvarra', 'Dornesk') AND state_name IN ('Central', 'Coastal')
  AND calendar_year = 2009 AND brand IN ('Brevalt', 'Quorvane')
