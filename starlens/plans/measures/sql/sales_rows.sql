-- Every stored sales row with the attributes of its dimensions, null where a key is unmatched.
SELECT s.*, calendar_date, year(calendar_date)::INT AS calendar_year,
       p.* EXCLUDE (product_key), p.product_key IS NOT NULL AS has_product,
       c.* EXCLUDE (customer_key), c.customer_key IS NOT NULL AS has_customer
FROM mart_sales AS s
LEFT JOIN mart_date AS d ON s.date_key = d.date_key
LEFT JOIN mart_product AS p ON s.product_key = p.product_key
LEFT JOIN mart_customer AS c ON s.customer_key = c.customer_key
