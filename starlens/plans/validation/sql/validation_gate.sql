WITH checks(check_name, violations) AS (
    SELECT 'orphan_product', count(*) FROM mart_sales ANTI JOIN mart_product USING (product_key)
    UNION ALL
    SELECT 'orphan_customer', count(*) FROM mart_sales ANTI JOIN mart_customer USING (customer_key)
    UNION ALL SELECT 'orphan_date', count(*) FROM mart_sales ANTI JOIN mart_date USING (date_key)
    UNION ALL SELECT 'unmatched_brand', count(*) FROM mart_forecast WHERE brand_key IS NULL
    UNION ALL SELECT 'unmatched_geography', count(*) FROM mart_forecast WHERE geography_key IS NULL
    UNION ALL SELECT 'nonpositive_amount', count(*) FROM mart_sales WHERE sales_amount <= 0
)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS may_load FROM checks
