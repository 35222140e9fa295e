-- uses: clean_sales
SELECT product_key, product_name, brand, category, subcategory
FROM clean_sales
WHERE product_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY source_order) = 1
