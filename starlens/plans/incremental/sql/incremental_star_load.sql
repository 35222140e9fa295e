-- uses: build_fact_sales, build_fact_forecast, build_dim_product, build_dim_date, named_forecast
-- uses: append_fact_sales, upsert_dim_customer, merge_forecast_revision
WITH gate AS (
    SELECT NOT EXISTS (FROM build_fact_sales
                       WHERE product_key IS NULL OR customer_key IS NULL OR sales_amount <= 0)
       AND NOT EXISTS (FROM build_fact_forecast WHERE brand_key IS NULL OR geography_key IS NULL)
           AS applied
), products AS (
    SELECT product_key, brand FROM mart_product
    UNION ALL
    SELECT product_key, brand FROM build_dim_product ANTI JOIN mart_product USING (product_key)
    WHERE (FROM gate)
), customers AS (
    SELECT customer_key, country_region FROM mart_customer WHERE NOT (FROM gate)
    UNION ALL SELECT customer_key, country_region FROM upsert_dim_customer WHERE (FROM gate)
), spine AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT calendar_date AS day FROM mart_date
          UNION ALL SELECT calendar_date FROM build_dim_date)
), days AS (
    SELECT date_key, year(calendar_date)::INT AS calendar_year FROM mart_date
    UNION ALL
    SELECT strftime(day, '%Y%m%d')::BIGINT AS new_key, year(day)::INT FROM spine
    WHERE (FROM gate) AND new_key NOT IN (SELECT date_key FROM mart_date)
), plan AS (
    SELECT calendar_year, country_region, brand, forecast FROM named_forecast WHERE NOT (FROM gate)
    UNION ALL
    SELECT forecast_year, country_region, brand, forecast FROM merge_forecast_revision
    WHERE (FROM gate)
), facts AS (
    SELECT calendar_year, country_region, brand, is_new, sales_amount, NULL AS planned
    FROM append_fact_sales
    LEFT JOIN days USING (date_key)
    LEFT JOIN products USING (product_key)
    LEFT JOIN customers USING (customer_key)
    WHERE sales_amount IS NOT NULL AND (NOT is_new OR (FROM gate))
    UNION ALL
    SELECT calendar_year, country_region, brand, NULL, NULL, forecast FROM plan
    WHERE forecast IS NOT NULL
      AND brand IN (SELECT brand FROM products)
      AND country_region IN (SELECT country_region FROM customers)
      AND calendar_year IN (SELECT calendar_year FROM days)
)
SELECT 3 - bit_count(grouping(country_region, brand))::INT AS level_number,
       calendar_year, country_region, brand,
       count(sales_amount) AS line_count,
       count(*) FILTER (is_new) AS new_lines,
       sum(sales_amount) AS sales,
       sum(planned) AS forecast,
       coalesce(sales, 0) - coalesce(forecast, 0) AS difference,
       coalesce(difference / nullif(forecast, 0), 0) AS variance_ratio,
       1 - abs(variance_ratio) AS accuracy,
       (FROM gate) AS applied
FROM facts
GROUP BY calendar_year, ROLLUP (country_region, brand)
