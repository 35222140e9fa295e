-- uses: clean_sales
SELECT customer_key, customer_code, customer_name, education, occupation,
       continent, city, state_name, country_region
FROM clean_sales
WHERE customer_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY source_order) = 1
