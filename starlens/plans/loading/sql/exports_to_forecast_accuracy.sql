-- uses: priced_sales, clean_forecast, build_dim_product, build_dim_customer, build_dim_date
WITH facts AS (
    SELECT c.country_region, year(order_date)::INT AS calendar_year, sales_amount, NULL AS planned
    FROM priced_sales LEFT JOIN build_dim_customer AS c USING (customer_key)
    UNION ALL
    SELECT country_region, forecast_year, NULL, forecast
    FROM clean_forecast
    WHERE forecast IS NOT NULL
      AND brand IN (SELECT brand FROM build_dim_product)
      AND country_region IN (SELECT country_region FROM build_dim_customer)
      AND forecast_year IN (SELECT calendar_year FROM build_dim_date)
)
SELECT country_region, calendar_year,
       sum(sales_amount) AS sales,
       sum(planned) AS forecast,
       coalesce(sales, 0) - coalesce(forecast, 0) AS difference,
       coalesce(difference / nullif(forecast, 0), 0) AS variance_ratio,
       1 - abs(variance_ratio) AS accuracy
FROM facts
GROUP BY 1, 2
