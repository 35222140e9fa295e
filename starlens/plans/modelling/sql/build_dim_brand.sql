-- uses: clean_sales, clean_forecast
SELECT row_number() OVER (ORDER BY brand) AS brand_key, brand
FROM (SELECT brand FROM clean_sales UNION SELECT brand FROM clean_forecast)
WHERE brand IS NOT NULL
