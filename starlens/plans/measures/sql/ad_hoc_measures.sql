-- All eleven measures by country, brand and product name, with 2009 selected.
-- uses: sales_lines, counted_forecast
WITH facts AS (
    SELECT country_region, brand, product_name, calendar_year, sales_amount, NULL AS planned,
           (calendar_date + INTERVAL 1 YEAR)::DATE IN (SELECT calendar_date FROM mart_date)
               AS has_later_day
    FROM sales_lines
    WHERE calendar_year IN (2008, 2009)
    UNION ALL
    SELECT country_region, brand, product_name, calendar_year, NULL, forecast, NULL
    FROM counted_forecast JOIN (SELECT DISTINCT brand, product_name FROM mart_product) USING (brand)
    WHERE calendar_year = 2009
), sums AS (
    SELECT country_region, brand, product_name,
           sum(sales_amount) FILTER (calendar_year = 2009) AS sales,
           sum(sales_amount) FILTER (calendar_year = 2008) AS base,
           sum(sales_amount) FILTER (calendar_year = 2008 AND has_later_day) AS earlier,
           sum(planned) AS planned
    FROM facts
    GROUP BY ALL
)
SELECT country_region, brand, product_name,
       sales AS total_sales,
       sales AS year_sales,
       base AS base_year_sales,
       CASE WHEN coalesce(sales, base) IS NOT NULL
            THEN coalesce((coalesce(sales, 0) - base) / nullif(base, 0), 0) END AS sales_growth,
       coalesce(sales - earlier, sales, -earlier) AS yoy_difference,
       CASE WHEN sales IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY country_region, brand ORDER BY sales DESC)::INT
       END AS product_rank,
       CASE WHEN sales IS NOT NULL
            THEN coalesce(sales / nullif(sum(sales) OVER (PARTITION BY country_region), 0), 0)
       END AS product_share,
       planned AS forecast_amount,
       coalesce(sales - planned, sales, -planned) AS forecast_vs_actual,
       CASE WHEN forecast_vs_actual IS NOT NULL
            THEN coalesce(forecast_vs_actual / nullif(planned, 0), 0) END AS forecast_variance,
       1 - abs(coalesce(forecast_variance, 0)) AS forecast_accuracy
FROM sums
