-- The control figures of the dashboard under the default selection.
-- uses: sales_lines, counted_forecast, sliced_kpis, slicer_options
WITH places AS (
    FROM mart_customer
    WHERE country_region IN ('Kelvarra', 'Dornesk') AND state_name IN ('Central', 'Coastal')
), placed AS (
    SELECT *, brand IN ('Brevalt', 'Quorvane') AS has_brand
    FROM sales_lines SEMI JOIN places USING (customer_key)
), passing AS (
    FROM placed WHERE has_brand AND calendar_year = 2009
), countries AS (
    SELECT sum(sales_amount) FILTER (calendar_year = 2009) AS sales_2009,
           sum(sales_amount) FILTER (calendar_year = 2008) AS sales_2008,
           sum(forecast) AS forecast
    FROM (FROM placed WHERE has_brand AND calendar_year IN (2008, 2009)
          UNION ALL BY NAME
          FROM counted_forecast SEMI JOIN places USING (country_region)
          WHERE calendar_year = 2009 AND brand IN ('Brevalt', 'Quorvane'))
    GROUP BY country_region
), best_products AS (
    SELECT sum(sales_amount) AS sales FROM passing GROUP BY product_name
    QUALIFY dense_rank() OVER (ORDER BY sales DESC) <= 10
), brands AS (
    SELECT sum(sales_amount) AS sales FROM passing GROUP BY brand
), figures(visual, column_name, cells) AS (
    SELECT 'kpi_summary', 'total_sales', [total_sales::DOUBLE] FROM sliced_kpis
    UNION ALL SELECT 'kpi_summary', 'sales_2009', [sales_2009] FROM sliced_kpis
    UNION ALL SELECT 'kpi_summary', 'growth', [growth] FROM sliced_kpis
    UNION ALL SELECT 'kpi_summary', 'forecast', [forecast] FROM sliced_kpis
    UNION ALL SELECT 'kpi_summary', 'accuracy', [accuracy] FROM sliced_kpis
    UNION ALL SELECT 'country_comparison', 'sales_2009', list(sales_2009) FROM countries
    UNION ALL SELECT 'country_comparison', 'sales_2008', list(sales_2008) FROM countries
    UNION ALL SELECT 'country_comparison', 'forecast', list(forecast) FROM countries
    UNION ALL SELECT 'top_products', 'sales', list(sales) FROM best_products
    UNION ALL SELECT 'top_products', 'sales_share', list(coalesce(sales / nullif(
        (SELECT sum(sales_amount) FROM placed WHERE calendar_year = 2009), 0), 0))
    FROM best_products
    UNION ALL SELECT 'brand_mix', 'sales', list(sales) FROM brands
    UNION ALL SELECT 'brand_mix', 'sales_share',
        list(coalesce(sales / nullif((SELECT sum(sales) FROM brands), 0), 0))
    FROM brands
    UNION ALL SELECT 'sales_trend', 'sales', list(sales) FROM (
        SELECT sum(sales_amount) AS sales FROM passing
        GROUP BY calendar_year,
                 ROLLUP (quarter(calendar_date), month(calendar_date), calendar_date))
    UNION ALL SELECT 'top_customers', 'sales', list(sales) FROM (
        SELECT sum(sales_amount) AS sales FROM passing GROUP BY customer_key
        ORDER BY sales DESC LIMIT 10)
    UNION ALL SELECT 'category_breakdown', 'sales', list(sales) FROM (
        SELECT sum(sales_amount) AS sales FROM passing GROUP BY ROLLUP (category, subcategory)
        HAVING count(*) > 0)
    UNION ALL SELECT 'slicer_options', 'members', list(members) FROM slicer_options
    WHERE slicer != 'state_name' OR parent_country IN ('Kelvarra', 'Dornesk')
)
SELECT visual, column_name, coalesce(len(cells), 0) AS row_count, list_sum(cells) AS control_total
FROM figures
