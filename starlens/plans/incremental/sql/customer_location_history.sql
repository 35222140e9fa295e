-- uses: clean_sales
WITH days AS (
    SELECT customer_key, order_date, [city, state_name, country_region] AS place
    FROM clean_sales
    WHERE customer_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key, order_date ORDER BY source_order DESC) = 1
), moves AS (
    FROM days
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY customer_key ORDER BY order_date)
)
SELECT customer_key, row_number() OVER by_date::INT AS version_number,
       place[1] AS city, place[2] AS state_name, place[3] AS country_region,
       order_date AS valid_from, lead(order_date) OVER by_date AS valid_to
FROM moves
WINDOW by_date AS (PARTITION BY customer_key ORDER BY order_date)
