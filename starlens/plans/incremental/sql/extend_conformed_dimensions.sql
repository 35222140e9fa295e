-- uses: build_dim_brand, build_dim_geography
WITH stored(dimension_name, member_key, member_name, continent) AS (
    SELECT 'geography', geography_key, country_region, continent FROM mart_geography
    UNION ALL SELECT 'brand', brand_key, brand, NULL FROM mart_brand
), found(dimension_name, member_name, continent) AS (
    SELECT 'geography', country_region, continent FROM build_dim_geography
    UNION ALL SELECT 'brand', brand, NULL FROM build_dim_brand
), largest AS (
    SELECT dimension_name, max(member_key) AS last_key FROM stored GROUP BY ALL
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT dimension_name,
       coalesce(last_key, 0) + row_number() OVER (PARTITION BY dimension_name ORDER BY member_name),
       member_name, continent, true
FROM (FROM found ANTI JOIN stored USING (dimension_name, member_name))
LEFT JOIN largest USING (dimension_name)
