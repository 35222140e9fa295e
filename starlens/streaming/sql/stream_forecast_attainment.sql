-- uses: priced_sales, clean_forecast
WITH cells AS (
    SELECT country_region, brand, forecast_year, sum(forecast) AS forecast
    FROM clean_forecast
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT *, year(order_date) AS forecast_year, sum(sales_amount) OVER (
        PARTITION BY country_region, brand, year(order_date) ORDER BY order_date
    ) AS so_far
    FROM priced_sales
)
SELECT country_region, brand, cells.forecast_year, forecast,
       coalesce(sum(sales_amount), 0) AS sales,
       coalesce(sales / nullif(forecast, 0), 0) AS attainment,
       min(order_date) FILTER (so_far >= forecast) AS reached_on
FROM cells LEFT JOIN lines USING (country_region, brand, forecast_year)
GROUP BY 1, 2, 3, 4
