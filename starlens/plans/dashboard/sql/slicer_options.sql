WITH offered(slicer, parent_country, choice) AS (
    SELECT 'state_name', country_region, state_name FROM mart_customer
    UNION ALL SELECT 'country_region', NULL, country_region FROM mart_customer
    UNION ALL SELECT 'brand', NULL, brand FROM mart_product
    UNION ALL SELECT 'calendar_year', NULL, year(calendar_date)::VARCHAR FROM mart_date
)
SELECT *, count(*) AS members FROM offered WHERE choice IS NOT NULL GROUP BY ALL
