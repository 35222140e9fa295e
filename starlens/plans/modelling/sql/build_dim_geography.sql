-- uses: clean_sales, clean_forecast
WITH countries AS (
    SELECT country_region FROM clean_sales UNION SELECT country_region FROM clean_forecast
), first_lines AS (
    SELECT country_region, continent
    FROM clean_sales
    QUALIFY row_number() OVER (PARTITION BY country_region ORDER BY source_order) = 1
)
SELECT row_number() OVER (ORDER BY country_region) AS geography_key,
       coalesce(continent, 'Unknown') AS continent,
       country_region
FROM countries LEFT JOIN first_lines USING (country_region)
WHERE country_region IS NOT NULL
