WITH checks(check_name, found) AS (
    SELECT 'amount_formula', count(*)
    FROM mart_sales
    WHERE ((sales_amount::DECIMAL(28, 2) * 100)::DOUBLE = round_even(quantity * net_price * 100, 0))
        IS NOT TRUE
    UNION ALL
    SELECT 'sales_key_gaps', max(sales_key) - min(sales_key) + 1 - count(*) FROM mart_sales
    UNION ALL
    SELECT 'calendar_gaps',
           max(calendar_date) - min(calendar_date) + 1 - count(DISTINCT calendar_date)
    FROM mart_date
    UNION ALL
    SELECT 'forecast_grain', count(*) - count(DISTINCT [forecast_year, geography_key, brand_key])
    FROM mart_forecast
    UNION ALL
    SELECT 'forecast_year_outside', count(*)
    FROM mart_forecast ANTI JOIN mart_date ON forecast_year = year(calendar_date)
    UNION ALL
    SELECT 'brand_not_shared', count(brand) FROM mart_product ANTI JOIN mart_brand USING (brand)
    UNION ALL
    SELECT 'country_not_shared', count(country_region)
    FROM mart_customer ANTI JOIN mart_geography USING (country_region)
)
SELECT check_name, coalesce(found, 0) AS violations, violations = 0 AS passed FROM checks
